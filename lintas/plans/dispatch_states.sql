-- Per assigned order: first courier; ASSIGNED or PICKED_UP from the later of last assignment and
-- last confirm after the first assignment.
WITH d AS (SELECT * FROM dispatch_requests WHERE kind = 'dispatch'),
q AS (
  SELECT request_id, seq, order_id, pickup_zone, row_number() OVER (PARTITION BY pickup_zone ORDER BY seq) AS k
  FROM d WHERE order_id IS NOT NULL AND order_id <> '' AND pickup_zone IS NOT NULL),
s AS (SELECT zone, id, row_number() OVER (PARTITION BY zone ORDER BY id) AS k FROM couriers WHERE status = 'AVAILABLE'),
a AS (SELECT q.seq, q.order_id, s.id AS courier_id FROM q JOIN s ON s.zone = q.pickup_zone AND s.k = q.k),
o AS (SELECT order_id, arg_min(courier_id, seq) AS courier_id, min(seq) AS first_seq, max(seq) AS last_assign
      FROM a GROUP BY order_id),
c AS (SELECT o.order_id, max(r.seq) AS last_confirm FROM o JOIN dispatch_requests r
      ON r.kind = 'confirm' AND r.order_id = o.order_id AND r.seq > o.first_seq GROUP BY o.order_id)
SELECT o.order_id, 'DSP-' || o.order_id AS dispatch_id, o.courier_id,
  CASE WHEN c.last_confirm > o.last_assign THEN 'PICKED_UP' ELSE 'ASSIGNED' END AS status
FROM o LEFT JOIN c USING (order_id)
