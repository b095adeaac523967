-- Shipments per recipient province.
WITH {{event_log}}, {{shipment_fold}}, {{locations}}
SELECT r.province AS destination_province, count(*) AS shipments
FROM fact f JOIN locations r ON r.raw_city IS NOT DISTINCT FROM f.recipient_city GROUP BY r.province
