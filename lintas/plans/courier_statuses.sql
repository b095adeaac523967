-- Snapshot statuses after the last status change of each known id.
WITH s AS (
  SELECT courier_id, status FROM courier_requests WHERE kind = 'status'
  QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY seq DESC) = 1)
SELECT c.id, CASE WHEN s.courier_id IS NOT NULL THEN s.status ELSE c.status END AS status
FROM couriers c LEFT JOIN s ON s.courier_id = c.id
