recs AS (
  SELECT topic, "partition", "offset", key, "timestamp" AS record_ts, value,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
  FROM topic_records),
decoded AS (
  SELECT topic, "partition", "offset", key, record_ts, NOT ok AS malformed,
    CASE WHEN ok THEN json_extract_string(value, '$."event_id"') END AS event_id,
    CASE WHEN ok THEN json_extract_string(value, '$."event_type"') END AS event_type,
    CASE WHEN ok THEN json_extract_string(value, '$."user_id"') END AS user_id,
    CASE WHEN ok THEN json_extract_string(value, '$."awb"') END AS awb,
    CASE WHEN ok THEN json_extract_string(value, '$."occurred_at"') END AS occurred_at,
    CASE WHEN ok THEN json_extract_string(value, '$."resi_id"') END AS resi_id,
    CASE WHEN ok THEN json_extract_string(value, '$."location_code"') END AS location_code,
    CASE WHEN ok THEN json_extract_string(value, '$."activity_code"') END AS activity_code,
    CASE WHEN ok THEN json_extract_string(value, '$."timestamp"') END AS ts_text,
    CASE WHEN ok AND json_type(value, '$."metadata"') = 'OBJECT'
         THEN CAST(json_extract(value, '$."metadata"') AS MAP(VARCHAR, VARCHAR)) END AS metadata
  FROM recs),
routed AS (
  SELECT *,
    CASE WHEN string_split(topic, '.')[-1] IN ('order', 'shipping', 'tracking')
         THEN string_split(topic, '.')[-1] END AS route
  FROM decoded),
named AS (
  SELECT *,
    CASE WHEN route = 'tracking' THEN coalesce(nullif(resi_id, ''), nullif(awb, '')) ELSE nullif(awb, '') END
      AS waybill,
    CASE WHEN route = 'tracking' THEN coalesce(nullif(ts_text, ''), nullif(occurred_at, ''))
         ELSE nullif(occurred_at, '') END AS time_text
  FROM routed WHERE route IS NOT NULL),
timed AS (
  SELECT *,
    try_cast(regexp_extract(time_text,
      '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:?\d{2})?$', 1) AS TIMESTAMP) AS wall,
    CASE WHEN regexp_matches(time_text, '[+-]\d{2}:?\d{2}$')
         AND regexp_matches(time_text, '[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?[+-]\d{2}:?\d{2}$')
         THEN (CASE WHEN regexp_extract(time_text, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(regexp_extract(time_text, '([+-])(\d{2}):?(\d{2})$', 2) AS INTEGER) * 60
                 + CAST(regexp_extract(time_text, '([+-])(\d{2}):?(\d{2})$', 3) AS INTEGER))
         ELSE 0 END AS offset_min
  FROM named WHERE NOT malformed AND waybill IS NOT NULL),
events AS (
  SELECT topic, "partition", "offset", route, waybill AS awb, event_id, user_id, record_ts,
    CASE WHEN route = 'shipping' THEN coalesce(nullif(event_type, ''), 'package.picked_up') ELSE event_type END
      AS event_type,
    CASE WHEN route = 'shipping' THEN nullif(metadata['courier_id'], '') END AS courier_id,
    CASE WHEN route = 'tracking' THEN
      (CASE WHEN starts_with(coalesce(nullif(activity_code, ''), nullif(event_type, ''), 'IN_TRANSIT'), 'package.')
            THEN upper(replace(coalesce(nullif(activity_code, ''), nullif(event_type, ''), 'IN_TRANSIT'), 'package.', ''))
            ELSE coalesce(nullif(activity_code, ''), nullif(event_type, ''), 'IN_TRANSIT') END) END AS status,
    CASE WHEN route = 'tracking' THEN
      (CASE WHEN starts_with(coalesce(nullif(location_code, ''), nullif(metadata['location'], ''), 'WH-BDG'), 'Warehouse ')
            THEN replace(coalesce(nullif(location_code, ''), nullif(metadata['location'], ''), 'WH-BDG'), 'Warehouse ', '')
            ELSE coalesce(nullif(location_code, ''), nullif(metadata['location'], ''), 'WH-BDG') END) END AS location,
    coalesce(wall, record_ts) AS event_at,
    CASE WHEN wall IS NULL THEN record_ts ELSE wall - to_minutes(offset_min) END AS event_instant,
    CASE route WHEN 'order' THEN 0 WHEN 'shipping' THEN 1 ELSE 2 END AS rank
  FROM timed)
