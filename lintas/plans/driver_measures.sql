-- Driver earnings (70% of the tariff) and rating by vehicle for each known-courier dispatch.
WITH {{event_log}}
SELECT e.topic, e."partition", e."offset", e.awb, e.courier_id, 0.70 * coalesce(o.tarif_total, 0.0) AS driver_earnings,
  CASE WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%MOTOR%' THEN 4.8
       WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%CAR%' OR upper(coalesce(c.vehicle_type, '')) LIKE '%VAN%' THEN 4.7
       WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%TRUCK%' THEN 4.6 ELSE 4.7 END AS driver_rating
FROM events e JOIN couriers c ON c.id = e.courier_id LEFT JOIN parcel_orders o ON o.awb = e.awb
WHERE e.route = 'shipping'
