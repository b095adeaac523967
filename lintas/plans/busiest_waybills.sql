-- The 20 waybills with the most broker records, per topic, with their share of all records that name a waybill.
WITH {{event_log}},
k AS (SELECT waybill AS awb, route FROM named WHERE NOT malformed AND waybill IS NOT NULL),
c AS (
  SELECT awb, count(*) AS records, count(*) FILTER (WHERE route = 'order') AS order_records,
    count(*) FILTER (WHERE route = 'shipping') AS shipping_records,
    count(*) FILTER (WHERE route = 'tracking') AS tracking_records
  FROM k GROUP BY awb)
SELECT awb, records, order_records, shipping_records, tracking_records,
  records / (SELECT count(*) FROM k) AS share
FROM c ORDER BY records DESC, awb LIMIT 20
