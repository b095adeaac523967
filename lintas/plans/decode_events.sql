-- Every record with its typed event fields; non-objects are malformed with null fields.
WITH {{event_log}}
SELECT topic, "partition", "offset", key, record_ts, malformed, event_id, event_type, user_id, awb, occurred_at,
  resi_id, location_code, activity_code, ts_text, metadata
FROM decoded
