-- Routable messages with one row per provider receipt, or one successful row without any (wording left out).
WITH {{validated}}, {{notification_log}}
SELECT message_ref, user_id, awb, channel, success, created_at FROM log
