r AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, value,
    CASE WHEN json_valid(value) THEN json_type(value) END AS jt FROM topic_records),
k AS (
  SELECT *, CASE WHEN jt = 'OBJECT' THEN json_keys(value) END AS keys FROM r),
f AS (
  SELECT *,
    list_filter(keys, lambda x: lower(x) = 'event_id')[-1] AS k_id,
    list_filter(keys, lambda x: lower(x) = 'event_type')[-1] AS k_type,
    list_filter(keys, lambda x: lower(x) = 'user_id')[-1] AS k_user,
    list_filter(keys, lambda x: lower(x) = 'awb')[-1] AS k_awb,
    list_filter(keys, lambda x: lower(x) = 'occurred_at')[-1] AS k_time,
    list_filter(keys, lambda x: lower(x) = 'metadata')[-1] AS k_meta
  FROM k),
v AS (
  SELECT topic, "partition", "offset", record_ts, jt,
    json_extract_string(value, '$."' || k_id || '"') AS event_id,
    json_extract_string(value, '$."' || k_type || '"') AS event_type,
    json_extract_string(value, '$."' || k_user || '"') AS user_id,
    json_extract_string(value, '$."' || k_awb || '"') AS awb,
    json_extract_string(value, '$."' || k_time || '"') AS occurred_at,
    json_extract(value, '$."' || k_meta || '"') AS meta
  FROM f),
validated AS (
  SELECT topic, "partition", "offset", record_ts, event_id, event_type, user_id, awb,
  CASE WHEN jt IS NULL OR jt NOT IN ('OBJECT', 'NULL') THEN 'malformed'
       WHEN meta IS NOT NULL AND json_type(meta) <> 'NULL' AND (json_type(meta) <> 'OBJECT' OR NOT
            coalesce(list_bool_and(list_transform(json_keys(meta),
              lambda x: json_type(meta, '$."' || x || '"') IN ('VARCHAR', 'NULL'))), true)) THEN 'malformed'
       WHEN occurred_at IS NOT NULL
            AND NOT (regexp_matches(occurred_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                     AND TRY_CAST(occurred_at AS TIMESTAMPTZ) IS NOT NULL)
         THEN 'malformed'
       WHEN user_id IS NULL OR user_id = '' THEN 'empty_user'
       WHEN awb IS NULL OR awb = '' THEN 'empty_awb'
       WHEN event_type IS NULL OR event_type NOT IN ('order.created', 'package.picked_up', 'package.in_transit',
                                                     'package.delivered', 'package.delivery_failed')
         THEN 'unknown_type' END AS reject_reason
FROM v)
