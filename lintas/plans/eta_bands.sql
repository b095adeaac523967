-- Delivery-time label from the exact service and the 100 km threshold.
WITH g AS (
  SELECT request_id, coalesce(service_type, '') AS svc,
    radians(coalesce(sender.coordinate.latitude, 0.0)) AS p1, radians(coalesce(recipient.coordinate.latitude, 0.0)) AS p2,
    radians(coalesce(recipient.coordinate.longitude, 0.0)) - radians(coalesce(sender.coordinate.longitude, 0.0)) AS dl
  FROM order_requests),
k AS (SELECT request_id, svc, 2 * 6371.0 * atan2(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)),
        sqrt(1 - (pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS km FROM g)
SELECT request_id,
  CASE WHEN svc = 'EXPRESS' THEN (CASE WHEN km <= 100 THEN '1 Hari' ELSE '2 Hari' END)
       WHEN svc = 'REGULAR' THEN (CASE WHEN km <= 100 THEN '2-3 Hari' ELSE '3-5 Hari' END)
       ELSE '5-7 Hari' END AS eta
FROM k
