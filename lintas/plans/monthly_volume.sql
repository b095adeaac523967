-- Shipments per month name with years merged; one 'No Data' row when empty.
WITH {{event_log}}, {{shipment_fold}}
SELECT CAST(month_num AS INTEGER) AS month_num, strftime(make_date(2000, month_num, 1), '%B') AS month_name,
  count(*) AS shipments
FROM fact GROUP BY month_num
UNION ALL
SELECT 0, 'No Data', 0 WHERE (SELECT count(*) FROM fact) = 0
