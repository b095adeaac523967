-- Requests booked as orders: flat fields, waybill, recomputed volumetric weight, tariff, distance and label.
WITH c AS (
  SELECT *, upper(coalesce(sender.city, '')) AS up, coalesce(service_type, '') AS svc,
    coalesce(package.actual_weight, 0.0) AS kg,
    coalesce(package.length, 0.0) * coalesce(package.width, 0.0) * coalesce(package.height, 0.0) / 6000.0 AS vol,
    radians(coalesce(sender.coordinate.latitude, 0.0)) AS p1, radians(coalesce(recipient.coordinate.latitude, 0.0)) AS p2,
    radians(coalesce(recipient.coordinate.longitude, 0.0)) - radians(coalesce(sender.coordinate.longitude, 0.0)) AS dl,
    lower(coalesce(recipient.full_address, '')) AS a, lower(coalesce(recipient.city, '')) AS rc
  FROM order_requests),
k AS (
  SELECT *, strftime(requested_at, '%y%m%d%H%M%S') AS sec,
    CASE up WHEN 'BANDUNG' THEN 'BDG' WHEN 'JAKARTA' THEN 'JKT' WHEN 'SURABAYA' THEN 'SUB'
      WHEN 'SEMARANG' THEN 'SMG' WHEN 'MEDAN' THEN 'MES' WHEN 'MAKASSAR' THEN 'UPG'
      WHEN 'YOGYAKARTA' THEN 'YRK' WHEN 'DENPASAR' THEN 'DPS'
      ELSE (CASE WHEN length(up) >= 3 THEN substr(up, 1, 3) ELSE 'BDG' END) END AS code,
    2 * 6371.0 * atan2(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)),
                       sqrt(1 - (pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS km
  FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY code, sec ORDER BY request_id) - 1 AS rk FROM k)
SELECT code || sec
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 46656) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 1296) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 36) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST(rk % 36 AS INTEGER) + 1, 1) AS awb,
  coalesce(sender.name, '') AS sender_name, coalesce(sender.phone, '') AS sender_phone,
  coalesce(sender.email, '') AS sender_email, coalesce(sender.full_address, '') AS sender_address,
  coalesce(sender.city, '') AS sender_city, coalesce(sender.coordinate.latitude, 0.0) AS sender_lat,
  coalesce(sender.coordinate.longitude, 0.0) AS sender_lng,
  coalesce(recipient.name, '') AS recipient_name, coalesce(recipient.phone, '') AS recipient_phone,
  coalesce(recipient.email, '') AS recipient_email, coalesce(recipient.full_address, '') AS recipient_address,
  coalesce(recipient.city, '') AS recipient_city, coalesce(recipient.coordinate.latitude, 0.0) AS recipient_lat,
  coalesce(recipient.coordinate.longitude, 0.0) AS recipient_lng,
  coalesce(package.length, 0.0) AS package_length, coalesce(package.width, 0.0) AS package_width,
  coalesce(package.height, 0.0) AS package_height, kg AS package_weight, vol AS volumetric_weight,
  svc AS service_type, coalesce(has_insurance, false) AS has_insurance, coalesce(has_packing, false) AS has_packing,
  (5000.0 * (CASE WHEN greatest(kg, vol) <= 0 THEN 1.0 ELSE greatest(kg, vol) END) + 1000.0 * km)
    * (CASE svc WHEN 'EXPRESS' THEN 1.5 WHEN 'CARGO' THEN 0.8 ELSE 1.0 END)
    * greatest(1.0,
      CASE WHEN contains(a, 'kopo') OR contains(rc, 'kopo') THEN 1.25 ELSE 1.0 END,
      CASE WHEN contains(a, 'dayeuhkolot') OR contains(rc, 'dayeuhkolot') THEN 1.20 ELSE 1.0 END,
      CASE WHEN contains(a, 'rancaekek') OR contains(rc, 'rancaekek') THEN 1.15 ELSE 1.0 END,
      CASE WHEN contains(a, 'cibaduyut') OR contains(rc, 'cibaduyut') THEN 1.15 ELSE 1.0 END)
    + (CASE WHEN coalesce(has_insurance, false) THEN 10000.0 ELSE 0.0 END)
    + (CASE WHEN coalesce(has_packing, false) THEN 20000.0 ELSE 0.0 END) AS tarif_total,
  km AS distance,
  CASE WHEN svc = 'EXPRESS' THEN (CASE WHEN km <= 100 THEN '1 Hari' ELSE '2 Hari' END)
       WHEN svc = 'REGULAR' THEN (CASE WHEN km <= 100 THEN '2-3 Hari' ELSE '3-5 Hari' END)
       ELSE '5-7 Hari' END AS eta,
  'Shipment Created' AS status, requested_at AS created_at
FROM r
