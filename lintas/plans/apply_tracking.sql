-- Status and location of the last tracking event after each start.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, arg_max(status, pos) AS order_status, arg_max(location, pos) AS warehouse_id
FROM marked WHERE route = 'tracking' AND pos > start_pos GROUP BY awb
