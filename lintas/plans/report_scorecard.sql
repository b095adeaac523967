-- Revenue, parcels, mean distance and notification success percent.
WITH {{event_log}}, {{shipment_fold}}
SELECT (SELECT coalesce(CAST(sum(tarif_dec) AS DOUBLE), 0.0) FROM fact) AS revenue,
  (SELECT count(*) FROM fact) AS parcels,
  (SELECT coalesce(CAST(avg(CAST(distance AS DECIMAL(18, 4))) AS DOUBLE), 0.0) FROM fact) AS avg_distance_km,
  (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE success) / count(*) END
   FROM notifications) AS notification_success_pct
