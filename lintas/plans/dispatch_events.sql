-- The package.picked_up event of each assignment.
WITH d AS (SELECT * FROM dispatch_requests WHERE kind = 'dispatch'),
q AS (
  SELECT request_id, requested_at, order_id, pickup_zone,
    row_number() OVER (PARTITION BY pickup_zone ORDER BY seq) AS k
  FROM d WHERE order_id IS NOT NULL AND order_id <> '' AND pickup_zone IS NOT NULL),
s AS (SELECT zone, id, row_number() OVER (PARTITION BY zone ORDER BY id) AS k FROM couriers WHERE status = 'AVAILABLE')
SELECT 'EVT-DSP-DSP-' || q.order_id || '-' || strftime(q.requested_at, '%Y%m%d%H%M%S') AS event_id,
  'package.picked_up' AS event_type, q.order_id AS awb, s.id AS courier_id, 'dispatch.assigned' AS status,
  q.requested_at AS occurred_at
FROM q JOIN s ON s.zone = q.pickup_zone AND s.k = q.k
