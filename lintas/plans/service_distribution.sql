-- Shipments per exact service type.
WITH {{event_log}}, {{shipment_fold}}
SELECT service_type, count(*) AS shipments FROM fact GROUP BY service_type
