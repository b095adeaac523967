-- Waybill = city code + yyMMddHHmmss + base-36 rank (4 digits) by request id within (code, second).
WITH c AS (
  SELECT request_id, requested_at, upper(coalesce(sender.city, '')) AS up FROM order_requests),
k AS (
  SELECT request_id, strftime(requested_at, '%y%m%d%H%M%S') AS sec,
    CASE up WHEN 'BANDUNG' THEN 'BDG' WHEN 'JAKARTA' THEN 'JKT' WHEN 'SURABAYA' THEN 'SUB'
      WHEN 'SEMARANG' THEN 'SMG' WHEN 'MEDAN' THEN 'MES' WHEN 'MAKASSAR' THEN 'UPG'
      WHEN 'YOGYAKARTA' THEN 'YRK' WHEN 'DENPASAR' THEN 'DPS'
      ELSE (CASE WHEN length(up) >= 3 THEN substr(up, 1, 3) ELSE 'BDG' END) END AS code
  FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY code, sec ORDER BY request_id) - 1 AS rk FROM k)
SELECT request_id,
  code || sec
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 46656) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 1296) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST((rk // 36) % 36 AS INTEGER) + 1, 1)
  || substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST(rk % 36 AS INTEGER) + 1, 1) AS awb
FROM r
