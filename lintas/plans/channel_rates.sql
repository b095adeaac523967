-- Success and failure percent per notification channel.
WITH {{event_log}}, {{shipment_fold}}
SELECT channel, 100.0 * count(*) FILTER (WHERE success) / count(*) AS success_pct,
  100.0 - 100.0 * count(*) FILTER (WHERE success) / count(*) AS failure_pct
FROM notifications GROUP BY channel
