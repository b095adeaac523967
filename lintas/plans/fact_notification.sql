-- One successful notification row per shipping (push) and tracking (email) record.
WITH {{event_log}}, {{shipment_fold}}
SELECT * FROM notifications
