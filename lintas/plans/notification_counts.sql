-- Shipping and tracking records after each start.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, CAST(notification_count AS INTEGER) AS notification_count FROM fact
