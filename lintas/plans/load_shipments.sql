-- Fact rows as loaded from order events: stored measures, recomputed volumetric weight, no courier yet.
WITH {{event_log}}, {{shipment_fold}}
SELECT f.awb, f.date_key, f.service_type, f.tarif_dec AS tarif_total, CAST(f.distance AS DECIMAL(18, 4)) AS distance_km,
  CAST(f.package_weight AS DECIMAL(18, 4)) AS package_weight,
  CAST(CAST(f.package_length * f.package_width * f.package_height / 6000.0 AS VARCHAR) AS DECIMAL(18, 4))
    AS volumetric_weight,
  o.status AS order_status, h.order_hub AS warehouse_id, 'N/A' AS courier_id,
  CAST(0 AS DECIMAL(18, 4)) AS driver_earnings, CAST(0 AS DECIMAL(18, 4)) AS driver_rating
FROM fact f JOIN parcel_orders o USING (awb) JOIN hubs h USING (awb)
