-- Per service: flags of the last matched order event, insurance fee of the first, price per km.
WITH {{event_log}},
m AS (
  SELECT o.service_type, o.has_insurance, o.has_packing, e.event_instant, e."partition", e."offset"
  FROM events e JOIN parcel_orders o ON o.awb = e.awb WHERE e.route = 'order')
SELECT service_type,
  arg_max(has_insurance, (event_instant, "partition", "offset")) AS has_insurance,
  arg_max(has_packing, (event_instant, "partition", "offset")) AS has_packing,
  CAST(CASE WHEN service_type = 'EXPRESS' THEN 1500 ELSE 1000 END AS DECIMAL(18, 4)) AS base_price_per_km,
  CAST(CASE WHEN arg_min(has_insurance, (event_instant, "partition", "offset")) THEN 5000 ELSE 0 END
       AS DECIMAL(18, 4)) AS insurance_fee
FROM m GROUP BY service_type
