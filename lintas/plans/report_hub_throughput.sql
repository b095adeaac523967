-- Shipments and mean weight per hub, per region and overall.
WITH {{event_log}}, {{shipment_fold}},
hub_rows AS (
  SELECT coalesce(w.region, 'Unknown') AS region, coalesce(w.name, 'Transit Hub ' || f.warehouse_id) AS warehouse_name,
    CAST(f.package_weight AS DECIMAL(18, 4)) AS w
  FROM fact f LEFT JOIN warehouses w ON w.warehouse_id = f.warehouse_id)
SELECT 'hub' AS level, region, warehouse_name, count(*) AS shipments, CAST(avg(w) AS DOUBLE) AS avg_weight
FROM hub_rows GROUP BY region, warehouse_name
UNION ALL
SELECT 'region', region, NULL, count(*), CAST(avg(w) AS DOUBLE) FROM hub_rows GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(avg(w) AS DOUBLE) FROM hub_rows
