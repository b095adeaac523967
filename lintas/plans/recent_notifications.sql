-- The newest 100 notification log rows: by time, then message_ref, failures first.
WITH {{validated}}, {{notification_log}}
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, message_ref, success) AS INTEGER) AS position,
  message_ref, user_id, awb, channel, success, created_at
FROM log ORDER BY created_at DESC NULLS LAST, message_ref, success LIMIT 100
