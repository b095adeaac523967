-- Totals, success percent and counts by channel and event type.
WITH {{event_log}}, {{shipment_fold}}
SELECT channel, event_type, count(*) AS total,
  100.0 * count(*) FILTER (WHERE success) / count(*) AS success_pct,
  count(*) FILTER (WHERE success) AS success_count, count(*) FILTER (WHERE NOT success) AS failure_count
FROM notifications GROUP BY channel, event_type
