-- Seed hubs, hubs of started orders and every tracking location, with profiles or transit stubs.
WITH {{event_log}}, {{shipment_fold}},
ids AS (
  SELECT unnest(['WH-BDG', 'WH-JKT', 'WH-SUB', 'WH-UPI']) AS warehouse_id
  UNION SELECT h.order_hub FROM hubs h JOIN starts s USING (awb)
  UNION SELECT location FROM events WHERE route = 'tracking')
SELECT i.warehouse_id, coalesce(w.name, 'Transit Hub ' || i.warehouse_id) AS warehouse_name,
  coalesce(w.city, 'Unknown') AS city, coalesce(w.region, 'Unknown') AS region,
  coalesce(w.warehouse_type, 'TRANSIT') AS warehouse_type
FROM ids i LEFT JOIN warehouses w ON w.warehouse_id = i.warehouse_id
