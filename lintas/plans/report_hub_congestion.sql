-- Shipments by current hub name (stub names for unknown codes) and status.
WITH {{event_log}}, {{shipment_fold}}
SELECT coalesce(w.name, 'Transit Hub ' || f.warehouse_id) AS warehouse_name, f.order_status, count(*) AS shipments
FROM fact f LEFT JOIN warehouses w ON w.warehouse_id = f.warehouse_id
GROUP BY coalesce(w.name, 'Transit Hub ' || f.warehouse_id), f.order_status
