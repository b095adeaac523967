-- Status, hub and courier of every started shipment, replayed in event order.
WITH {{event_log}}, {{shipment_fold}}
SELECT awb, order_status, warehouse_id, courier_id FROM fold
