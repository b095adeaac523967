-- The 2025-2030 calendar plus every missing order or notification date.
WITH {{event_log}}, {{shipment_fold}},
days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2025-01-01', DATE '2030-12-31', INTERVAL 1 DAY) g(d)
  UNION SELECT CAST(created_at AS DATE) FROM fact
  UNION SELECT CAST(notif_at AS DATE) FROM notifications)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, strftime(d, '%A') AS day_of_week,
  CAST(month(d) AS SMALLINT) AS month_num, strftime(d, '%B') AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter,
  CAST(year(d) AS SMALLINT) AS year, isodow(d) IN (6, 7) AS is_weekend
FROM days
