hubs AS (
  SELECT o.awb, coalesce(p.warehouse_id, 'WH-BDG') AS order_hub
  FROM parcel_orders o LEFT JOIN inbound_packages p ON p.resi = o.awb),
ordered AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.awb ORDER BY event_instant, rank, "partition", "offset") AS pos
  FROM events e),
starts AS (
  SELECT awb, min(pos) AS start_pos, arg_min(event_at, pos) AS started_at
  FROM ordered WHERE route = 'order' AND awb IN (SELECT awb FROM parcel_orders) GROUP BY awb),
marked AS (
  SELECT d.*, s.start_pos, o.status AS order_status_stored, h.order_hub,
    d.route = 'shipping' AND d.courier_id IN (SELECT id FROM couriers) AS known_dispatch
  FROM ordered d JOIN starts s USING (awb) JOIN parcel_orders o USING (awb) JOIN hubs h USING (awb)
  WHERE d.pos >= s.start_pos),
fold AS (
  SELECT awb, any_value(start_pos) AS start_pos,
    arg_max(CASE WHEN route = 'order' THEN order_status_stored WHEN route = 'tracking' THEN status
                 ELSE 'PICKED_UP' END, pos) FILTER (WHERE route IN ('order', 'tracking') OR known_dispatch)
      AS order_status,
    arg_max(CASE WHEN route = 'order' THEN order_hub ELSE location END, pos)
      FILTER (WHERE route IN ('order', 'tracking')) AS warehouse_id,
    coalesce(arg_max(courier_id, pos) FILTER (WHERE known_dispatch), 'N/A') AS courier_id,
    arg_max(event_at, pos) FILTER (WHERE route = 'tracking' AND upper(status) = 'DELIVERED') AS delivered_at,
    count(*) FILTER (WHERE route IN ('shipping', 'tracking')) AS notification_count
  FROM marked GROUP BY awb),
fact AS (
  SELECT f.*, o.*  EXCLUDE (awb, status), s.started_at,
    CASE WHEN f.courier_id = 'N/A' THEN 0.0 ELSE 0.70 * o.tarif_total END AS driver_earnings,
    CASE WHEN f.courier_id = 'N/A' THEN 0.0
         WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%MOTOR%' THEN 4.8
         WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%CAR%' OR upper(coalesce(c.vehicle_type, '')) LIKE '%VAN%' THEN 4.7
         WHEN upper(coalesce(c.vehicle_type, '')) LIKE '%TRUCK%' THEN 4.6 ELSE 4.7 END AS driver_rating,
    date_diff('microsecond', o.created_at, f.delivered_at) / 3.6e9 AS actual_duration_hours,
    CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS date_key,
    year(o.created_at) AS year, month(o.created_at) AS month_num,
    CAST(o.tarif_total AS DECIMAL(18, 4)) AS tarif_dec
  FROM fold f JOIN parcel_orders o USING (awb) JOIN starts s USING (awb) LEFT JOIN couriers c ON c.id = f.courier_id),
notifications AS (
  SELECT topic, "partition", "offset", awb,
    CASE WHEN route = 'shipping' THEN 'push' ELSE 'email' END AS channel,
    CASE WHEN route = 'shipping' THEN event_type ELSE 'package.' || lower(status) END AS event_type,
    true AS success, event_at AS notif_at, CAST(strftime(event_at, '%Y%m%d') AS INTEGER) AS date_key
  FROM events WHERE route IN ('shipping', 'tracking'))
