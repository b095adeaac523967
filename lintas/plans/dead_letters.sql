-- Records the warehouse load cannot apply, with the first reason that holds.
WITH {{event_log}},
all_rows AS (
  SELECT n.topic, n."partition", n."offset", n.route, n.malformed, n.waybill, n.metadata,
    coalesce(t.event_instant, n.record_ts) AS event_instant
  FROM named n
  LEFT JOIN (SELECT topic, "partition", "offset", any_value(event_instant) AS event_instant FROM events
             GROUP BY ALL) t USING (topic, "partition", "offset")),
first_order AS (SELECT awb, min(event_instant) AS first_at FROM events WHERE route = 'order' GROUP BY awb),
classified AS (
  SELECT a.*,
    CASE WHEN a.malformed THEN 'malformed'
         WHEN a.waybill IS NULL THEN 'no_waybill'
         WHEN a.waybill NOT IN (SELECT awb FROM parcel_orders) THEN 'unknown_order'
         WHEN a.route = 'shipping' AND (nullif(a.metadata['courier_id'], '') IS NULL
                                        OR a.metadata['courier_id'] NOT IN (SELECT id FROM couriers)) THEN 'unknown_courier'
         WHEN a.route IN ('shipping', 'tracking') AND (f.first_at IS NULL OR a.event_instant < f.first_at)
           THEN 'before_order' END AS reason
  FROM all_rows a LEFT JOIN first_order f ON f.awb = a.waybill)
SELECT topic, "partition", "offset", reason, 1 AS attempts FROM classified WHERE reason IS NOT NULL
