-- Mean driver pay and rating over shipments with a courier.
WITH {{event_log}}, {{shipment_fold}}
SELECT coalesce(avg(driver_earnings), 0.0) AS avg_driver_earnings, coalesce(avg(driver_rating), 0.0) AS avg_driver_rating
FROM fact WHERE courier_id <> 'N/A'
