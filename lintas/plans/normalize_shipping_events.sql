-- Shipping records as dispatch events.
WITH {{event_log}}
SELECT topic, "partition", "offset", awb, event_id, event_type, courier_id, event_at, event_instant
FROM events WHERE route = 'shipping'
