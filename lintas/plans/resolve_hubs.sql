-- Hub of each order (inbound record, else WH-BDG) with its master profile or a transit stub.
WITH h AS (SELECT o.awb, coalesce(p.warehouse_id, 'WH-BDG') AS warehouse_id
           FROM parcel_orders o LEFT JOIN inbound_packages p ON p.resi = o.awb)
SELECT h.awb, h.warehouse_id, coalesce(w.name, 'Transit Hub ' || h.warehouse_id) AS warehouse_name,
  coalesce(w.city, 'Unknown') AS city, coalesce(w.region, 'Unknown') AS region,
  coalesce(w.warehouse_type, 'TRANSIT') AS warehouse_type
FROM h LEFT JOIN warehouses w ON w.warehouse_id = h.warehouse_id
