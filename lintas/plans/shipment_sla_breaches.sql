-- Delivered shipments with a promised time: hours late (negative when early) and whether late.
WITH {{event_log}}, {{shipment_fold}},
p AS (
  SELECT awb, eta, created_at, try_cast(eta AS TIMESTAMP) AS as_time,
    try_cast(regexp_extract(lower(trim(eta)), '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s+(\S+)', 1) AS DOUBLE) AS amount,
    regexp_extract(lower(trim(eta)), '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s+(\S+)', 2) AS unit
  FROM parcel_orders),
promised AS (
  SELECT awb,
    CASE WHEN eta IS NULL OR eta = '' THEN NULL
         WHEN as_time IS NOT NULL THEN as_time
         WHEN amount IS NOT NULL AND contains(unit, 'hour') THEN created_at + to_microseconds(CAST(round(amount * 3600e6) AS BIGINT))
         WHEN amount IS NOT NULL AND contains(unit, 'day') THEN created_at + to_microseconds(CAST(round(amount * 86400e6) AS BIGINT))
         WHEN amount IS NOT NULL AND contains(unit, 'min') THEN created_at + to_microseconds(CAST(round(amount * 60e6) AS BIGINT))
         ELSE created_at + INTERVAL 1 DAY END AS promised_at
  FROM p)
SELECT f.awb, p.promised_at, f.delivered_at, date_diff('microsecond', p.promised_at, f.delivered_at) / 3.6e9 AS hours_late,
  date_diff('microsecond', p.promised_at, f.delivered_at) > 0 AS late
FROM fact f JOIN promised p USING (awb) WHERE f.delivered_at IS NOT NULL AND p.promised_at IS NOT NULL
