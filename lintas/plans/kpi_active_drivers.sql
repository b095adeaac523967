-- Distinct couriers carrying a shipment.
WITH {{event_log}}, {{shipment_fold}}
SELECT count(DISTINCT courier_id) AS active_drivers FROM fact WHERE courier_id <> 'N/A'
