-- All started shipments, their revenue and mean delivery hours (0 when empty).
WITH {{event_log}}, {{shipment_fold}}
SELECT count(*) AS total_delivery, coalesce(CAST(sum(tarif_dec) AS DOUBLE), 0.0) AS total_revenue,
  coalesce(avg(actual_duration_hours), 0.0) AS avg_duration_hours
FROM fact
