-- Distinct (channel, event type) pairs of the notification fact.
WITH {{event_log}}, {{shipment_fold}}
SELECT DISTINCT channel, event_type FROM notifications
