-- k-th valid request of a zone (by seq) gets the zone's k-th available courier (by id).
WITH d AS (SELECT * FROM dispatch_requests WHERE kind = 'dispatch'),
q AS (
  SELECT request_id, pickup_zone, row_number() OVER (PARTITION BY pickup_zone ORDER BY seq) AS k
  FROM d WHERE order_id IS NOT NULL AND order_id <> '' AND pickup_zone IS NOT NULL),
s AS (
  SELECT zone, id, row_number() OVER (PARTITION BY zone ORDER BY id) AS k
  FROM couriers WHERE status = 'AVAILABLE'),
a AS (SELECT q.request_id, s.id AS courier_id FROM q JOIN s ON s.zone = q.pickup_zone AND s.k = q.k)
SELECT d.request_id, d.order_id, d.pickup_zone, a.courier_id,
  CASE WHEN a.courier_id IS NOT NULL THEN 'DSP-' || d.order_id END AS dispatch_id,
  CASE WHEN d.order_id IS NULL OR d.order_id = '' THEN 'rejected'
       WHEN a.courier_id IS NOT NULL THEN 'assigned' ELSE 'unassigned' END AS outcome
FROM d LEFT JOIN a ON a.request_id = d.request_id
