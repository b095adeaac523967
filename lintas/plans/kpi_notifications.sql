-- Notification rows and their success percent.
WITH {{event_log}}, {{shipment_fold}}
SELECT count(*) AS notification_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE success) / count(*) END
    AS notification_success_rate
FROM notifications
