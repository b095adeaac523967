-- Waybills on which the services disagree, gap by gap.
WITH {{event_log}},
confirmed AS (
  SELECT d.order_id FROM dispatch_requests d JOIN dispatch_requests c ON c.order_id = d.order_id AND c.seq > d.seq
  WHERE d.kind = 'dispatch' AND c.kind = 'confirm'),
gaps AS (
  SELECT awb, 'unbooked' AS gap FROM (
    SELECT order_id AS awb FROM dispatch_requests UNION SELECT resi FROM inbound_packages
    UNION SELECT resi FROM hub_requests UNION SELECT resi_id FROM tracking_logs UNION SELECT awb FROM events)
  WHERE awb NOT IN (SELECT awb FROM parcel_orders)
  UNION SELECT awb, 'order_event' FROM parcel_orders WHERE awb NOT IN (SELECT awb FROM events WHERE route = 'order')
  UNION SELECT order_id, 'pickup_event' FROM confirmed
  WHERE order_id NOT IN (SELECT awb FROM events WHERE route = 'shipping')
  UNION SELECT resi, 'inbound_event' FROM hub_requests
  WHERE action = 'inbound' AND resi NOT IN (SELECT awb FROM events WHERE route = 'tracking')
  UNION SELECT awb, 'scan_log' FROM events
  WHERE route = 'tracking' AND awb NOT IN (SELECT resi_id FROM tracking_logs WHERE resi_id IS NOT NULL))
SELECT awb, gap FROM gaps WHERE awb <> ''
