-- Shipments and revenue from each origin province to each destination city.
WITH {{event_log}}, {{shipment_fold}}, {{locations}}
SELECT s.province AS origin_province, r.city_kabupaten AS destination_city_kabupaten, count(*) AS shipments,
  CAST(sum(f.tarif_dec) AS DOUBLE) AS revenue
FROM fact f JOIN locations s ON s.raw_city IS NOT DISTINCT FROM f.sender_city
JOIN locations r ON r.raw_city IS NOT DISTINCT FROM f.recipient_city
GROUP BY s.province, r.city_kabupaten
