-- Messages with receipts but no successful one.
WITH {{validated}}, {{notification_log}},
wanted AS (SELECT DISTINCT message_ref, user_id, awb, channel FROM messages WHERE channel IN ('email', 'push'))
SELECT w.message_ref, w.user_id, w.awb, w.channel, count(*) AS attempts, max(r.attempted_at) AS last_attempt_at,
  (SELECT min(error) FROM receipts x WHERE x.message_ref = w.message_ref
   AND x.attempted_at = (SELECT max(attempted_at) FROM receipts y WHERE y.message_ref = w.message_ref)) AS last_error
FROM wanted w JOIN receipts r ON r.message_ref = w.message_ref
GROUP BY w.message_ref, w.user_id, w.awb, w.channel HAVING NOT bool_or(r.success)
