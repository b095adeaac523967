-- The in-transit event of every inbound scan that names a waybill.
SELECT request_id, 'EVT-INB-' || resi || '-' || strftime(requested_at, '%Y%m%d%H%M%S') AS event_id,
  'package.in_transit' AS event_type, resi AS awb, 'Warehouse ' || coalesce(warehouse_id, '') AS location,
  'inventory.inbound' AS status, requested_at AS occurred_at
FROM hub_requests WHERE action = 'inbound' AND resi IS NOT NULL AND resi <> ''
