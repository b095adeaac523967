-- Every record tried at 0, 1, 3, 7 and 15 hours after its timestamp, until its order and courier are known.
WITH {{event_log}},
tries AS (SELECT * FROM (VALUES (1, 0), (2, 1), (3, 3), (4, 7), (5, 15)) t(attempt, pauses)),
known AS (
  SELECT r.topic, r."partition", r."offset", r."timestamp" AS first_try, e.route, e.courier_id,
    (SELECT min(o.record_ts) FROM events o WHERE o.route = 'order' AND o.awb = e.awb
       AND o.awb IN (SELECT awb FROM parcel_orders)) AS announced_at,
    CASE WHEN e.route <> 'shipping' OR e.courier_id IN (SELECT id FROM couriers) THEN TIMESTAMP '0001-01-01'
         ELSE (SELECT min(requested_at) FROM courier_requests q WHERE q.kind = 'register' AND q.courier_id = e.courier_id)
         END AS registered_at
  FROM topic_records r LEFT JOIN (SELECT DISTINCT topic, "partition", "offset", route, awb, courier_id FROM events) e
    ON e.topic = r.topic AND e."partition" = r."partition" AND e."offset" = r."offset"),
settled AS (
  SELECT *, (SELECT min(attempt) FROM tries WHERE first_try + to_hours(pauses) >= announced_at
             AND first_try + to_hours(pauses) >= registered_at) AS attempt
  FROM known)
SELECT topic, "partition", "offset", CASE WHEN attempt IS NULL THEN 'dead' ELSE 'applied' END AS outcome,
  coalesce(attempt, 5) AS attempts,
  first_try + to_hours((SELECT pauses FROM tries t WHERE t.attempt = coalesce(settled.attempt, 5))) AS settled_at
FROM settled WHERE attempt IS DISTINCT FROM 1
