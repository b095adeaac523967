-- Shipments without a delivery, as of the newest record.
WITH {{event_log}}, {{shipment_fold}},
clock AS (SELECT max("timestamp") AS now FROM topic_records),
latest AS (SELECT awb, max(event_instant) AS last_event_at FROM events GROUP BY awb),
delivered AS (SELECT awb FROM fact WHERE delivered_at IS NOT NULL)
SELECT awb, order_status, warehouse_id, courier_id, last_event_at, epoch_us(now - last_event_at) / 3.6e9 AS idle_hours
FROM fold JOIN latest USING (awb), clock WHERE awb NOT IN (SELECT awb FROM delivered)
