-- Shipments per current hub.
WITH {{event_log}}, {{shipment_fold}}
SELECT warehouse_id, count(*) AS shipments FROM fact GROUP BY warehouse_id
