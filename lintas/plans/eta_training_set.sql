-- Delivered shipments (status exactly DELIVERED) with their stored measures and hours.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, CAST(CAST(distance AS DECIMAL(18, 4)) AS DOUBLE) AS distance_km,
  CAST(CAST(package_weight AS DECIMAL(18, 4)) AS DOUBLE) AS package_weight,
  CAST(CAST(CAST(package_length * package_width * package_height / 6000.0 AS VARCHAR) AS DECIMAL(18, 4)) AS DOUBLE)
    AS volumetric_weight,
  CASE WHEN service_type = 'EXPRESS' THEN 1 ELSE 0 END AS is_express, actual_duration_hours
FROM fact WHERE order_status = 'DELIVERED' AND actual_duration_hours IS NOT NULL
