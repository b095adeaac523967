-- Tracking records of both shapes as (waybill, status, location, time).
WITH {{event_log}}
SELECT topic, "partition", "offset", awb, status, location, event_at, event_instant
FROM events WHERE route = 'tracking'
