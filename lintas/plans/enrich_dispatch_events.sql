-- Shipping events with a known courier, its vehicle and the order's tariff (else 0).
WITH {{event_log}}
SELECT e.topic, e."partition", e."offset", e.awb, e.courier_id, c.vehicle_type,
  coalesce(o.tarif_total, 0.0) AS tarif_total
FROM events e JOIN couriers c ON c.id = e.courier_id LEFT JOIN parcel_orders o ON o.awb = e.awb
WHERE e.route = 'shipping'
