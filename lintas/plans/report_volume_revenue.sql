-- Shipments, total and mean tariff by year, month and service.
WITH {{event_log}}, {{shipment_fold}}
SELECT CAST(year AS INTEGER) AS year, CAST(month_num AS INTEGER) AS month_num, service_type,
  count(*) AS shipments, CAST(sum(tarif_dec) AS DOUBLE) AS total_tariff,
  CAST(sum(tarif_dec) AS DOUBLE) / count(*) AS avg_tariff
FROM fact GROUP BY year, month_num, service_type
