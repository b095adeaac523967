-- Tariff, distance and delivery-time label of each request, marked as a quote.
WITH f AS (
  SELECT request_id, coalesce(service_type, '') AS svc, coalesce(has_insurance, false) AS ins,
    coalesce(has_packing, false) AS pack, coalesce(package.actual_weight, 0.0) AS kg,
    coalesce(package.length, 0.0) * coalesce(package.width, 0.0) * coalesce(package.height, 0.0) / 6000.0 AS vol,
    radians(coalesce(sender.coordinate.latitude, 0.0)) AS p1,
    radians(coalesce(recipient.coordinate.latitude, 0.0)) AS p2,
    radians(coalesce(recipient.coordinate.longitude, 0.0)) - radians(coalesce(sender.coordinate.longitude, 0.0)) AS dl,
    lower(coalesce(recipient.full_address, '')) AS a, lower(coalesce(recipient.city, '')) AS c
  FROM order_requests),
g AS (
  SELECT *, 2 * 6371.0 * atan2(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)),
                               sqrt(1 - (pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS km,
    CASE WHEN greatest(kg, vol) <= 0 THEN 1.0 ELSE greatest(kg, vol) END AS charge,
    greatest(1.0,
      CASE WHEN contains(a, 'kopo') OR contains(c, 'kopo') THEN 1.25 ELSE 1.0 END,
      CASE WHEN contains(a, 'dayeuhkolot') OR contains(c, 'dayeuhkolot') THEN 1.20 ELSE 1.0 END,
      CASE WHEN contains(a, 'rancaekek') OR contains(c, 'rancaekek') THEN 1.15 ELSE 1.0 END,
      CASE WHEN contains(a, 'cibaduyut') OR contains(c, 'cibaduyut') THEN 1.15 ELSE 1.0 END) AS cong
  FROM f)
SELECT request_id, 'CALC-ONLY' AS awb,
  (5000.0 * charge + 1000.0 * km) * (CASE svc WHEN 'EXPRESS' THEN 1.5 WHEN 'CARGO' THEN 0.8 ELSE 1.0 END) * cong
    + (CASE WHEN ins THEN 10000.0 ELSE 0.0 END) + (CASE WHEN pack THEN 20000.0 ELSE 0.0 END) AS tarif_total,
  km AS distance,
  CASE WHEN svc = 'EXPRESS' THEN (CASE WHEN km <= 100 THEN '1 Hari' ELSE '2 Hari' END)
       WHEN svc = 'REGULAR' THEN (CASE WHEN km <= 100 THEN '2-3 Hari' ELSE '3-5 Hari' END)
       ELSE '5-7 Hari' END AS eta,
  'Calculated' AS status
FROM g
