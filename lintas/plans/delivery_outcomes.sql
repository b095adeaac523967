-- Last DELIVERED scan after the start and hours since the order was created.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, delivered_at, actual_duration_hours FROM fact WHERE delivered_at IS NOT NULL
