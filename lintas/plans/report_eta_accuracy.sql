-- Deliveries, mean actual hours by year, month and service (the error column needs the walk-forward model).
WITH {{event_log}}, {{shipment_fold}}
SELECT CAST(year AS INTEGER) AS year, CAST(month_num AS INTEGER) AS month_num, service_type,
  count(*) AS deliveries, avg(actual_duration_hours) AS avg_duration_hours
FROM fact WHERE actual_duration_hours IS NOT NULL GROUP BY year, month_num, service_type
