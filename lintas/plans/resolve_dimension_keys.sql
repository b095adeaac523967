-- Natural dimension values of each order: date, origin, destination, hub and service.
WITH {{locations}}
SELECT o.awb, CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS date_key,
  s.province AS origin_province, s.city_kabupaten AS origin_city_kabupaten,
  r.province AS destination_province, r.city_kabupaten AS destination_city_kabupaten,
  coalesce(p.warehouse_id, 'WH-BDG') AS warehouse_id, o.service_type
FROM parcel_orders o
LEFT JOIN inbound_packages p ON p.resi = o.awb
JOIN locations s ON s.raw_city IS NOT DISTINCT FROM o.sender_city
JOIN locations r ON r.raw_city IS NOT DISTINCT FROM o.recipient_city
