-- Available couriers per zone (null zone is its own row).
SELECT zone, count(*) FILTER (WHERE status = 'AVAILABLE') AS available_count FROM couriers GROUP BY zone
