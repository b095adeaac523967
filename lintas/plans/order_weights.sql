-- Volumetric weight L*W*H/6000 and chargeable weight (the larger one; 1 when that is <= 0).
WITH w AS (
  SELECT request_id, coalesce(package.actual_weight, 0.0) AS kg,
    coalesce(package.length, 0.0) * coalesce(package.width, 0.0) * coalesce(package.height, 0.0) / 6000.0 AS vol
  FROM order_requests)
SELECT request_id, vol AS volumetric_weight,
  CASE WHEN greatest(kg, vol) <= 0 THEN 1.0 ELSE greatest(kg, vol) END AS chargeable_weight
FROM w
