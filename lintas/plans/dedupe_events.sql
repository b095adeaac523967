-- First record of each non-empty event id by (record time, partition, offset, topic); others without id pass.
WITH {{event_log}}
SELECT topic, "partition", "offset", event_id FROM decoded
WHERE event_id IS NOT NULL AND event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, "partition", "offset", topic) = 1
UNION ALL
SELECT topic, "partition", "offset", event_id FROM decoded WHERE event_id IS NULL OR event_id = ''
