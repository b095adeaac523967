-- Distinct normalized sender and recipient locations of started shipments.
WITH {{event_log}}, {{shipment_fold}}, {{locations}}
SELECT DISTINCT l.province, l.city_kabupaten, l.district_kecamatan, l.subdistrict_kelurahan
FROM fact f JOIN locations l ON l.raw_city IS NOT DISTINCT FROM f.sender_city OR l.raw_city IS NOT DISTINCT FROM f.recipient_city
