messages AS (
  SELECT event_id AS message_ref, user_id, awb,
    CASE WHEN event_type = 'package.delivery_failed' THEN 'email' ELSE 'push' END AS channel, record_ts AS sent_at
  FROM validated WHERE reject_reason IS NULL
  UNION ALL
  SELECT 'DM-' || CAST(message_id AS VARCHAR), user_id, awb, channel, requested_at FROM direct_messages),
receipts AS (SELECT DISTINCT message_ref, channel, success, error, attempted_at FROM send_outcomes),
log AS (
  SELECT m.message_ref, m.user_id, m.awb, m.channel, coalesce(r.success, true) AS success,
    CASE WHEN r.attempted_at IS NOT NULL THEN r.attempted_at ELSE m.sent_at END AS created_at
  FROM messages m LEFT JOIN receipts r ON r.message_ref = m.message_ref
  WHERE m.channel IN ('email', 'push'))
