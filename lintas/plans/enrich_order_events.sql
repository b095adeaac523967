-- Order records of booked waybills with the stored order row.
WITH {{event_log}}
SELECT e.topic, e."partition", e."offset", e.awb, o.service_type, o.has_insurance, o.has_packing, o.tarif_total,
  o.distance, o.package_weight, o.volumetric_weight, o.status, o.created_at
FROM events e JOIN parcel_orders o ON o.awb = e.awb WHERE e.route = 'order'
