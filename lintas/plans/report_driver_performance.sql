-- Mean driver pay and rating and distinct couriers by year, month and origin province.
WITH {{event_log}}, {{shipment_fold}}, {{locations}}
SELECT CAST(f.year AS INTEGER) AS year, CAST(f.month_num AS INTEGER) AS month_num, l.province AS origin_province,
  avg(CAST(f.driver_earnings AS DECIMAL(18, 4))) AS avg_earnings, avg(CAST(f.driver_rating AS DECIMAL(18, 4))) AS avg_rating,
  count(DISTINCT f.courier_id) AS drivers
FROM fact f JOIN locations l ON l.raw_city IS NOT DISTINCT FROM f.sender_city
WHERE f.courier_id <> 'N/A' GROUP BY f.year, f.month_num, l.province
