-- Courier, pay and rating from the last known-courier dispatch after each start.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, courier_id, driver_earnings, driver_rating FROM fact WHERE courier_id <> 'N/A'
