-- Per courier and day: dispatch events naming a known courier, and deliveries of the shipments it holds.
WITH {{event_log}}, {{shipment_fold}},
d AS (SELECT courier_id, CAST(event_at AS DATE) AS day, count(*) AS dispatches FROM events
      WHERE route = 'shipping' AND courier_id IN (SELECT id FROM couriers) GROUP BY ALL),
v AS (SELECT courier_id, CAST(delivered_at AS DATE) AS day, count(*) AS deliveries FROM fact
      WHERE courier_id <> 'N/A' AND delivered_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.courier_id, v.courier_id) AS courier_id, coalesce(d.day, v.day) AS day,
  coalesce(d.dispatches, 0) AS dispatches, coalesce(v.deliveries, 0) AS deliveries
FROM d FULL OUTER JOIN v ON d.courier_id = v.courier_id AND d.day = v.day
