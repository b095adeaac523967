-- One CREATED manifest per create request.
SELECT manifest_id, truck_id, driver_name, warehouse_id AS origin_warehouse, 'CREATED' AS status,
  requested_at AS created_at
FROM hub_requests WHERE action = 'manifest_create'
