-- Monthly revenue with the change from the previous calendar month.
WITH {{event_log}}, {{shipment_fold}},
m AS (SELECT year, month_num, CAST(sum(tarif_dec) AS DOUBLE) AS revenue, year * 12 + month_num - 1 AS idx
      FROM fact GROUP BY year, month_num)
SELECT CAST(a.year AS INTEGER) AS year, CAST(a.month_num AS INTEGER) AS month_num, a.revenue,
  b.revenue AS prev_revenue, a.revenue - b.revenue AS change,
  CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / b.revenue END AS change_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
