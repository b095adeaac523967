-- Stays of parcels at hubs: from the first scan there to the next scan elsewhere or the delivery.
WITH {{event_log}},
scans AS (
  SELECT DISTINCT awb, event_instant, "partition", "offset", location, upper(status) = 'DELIVERED' AS delivered
  FROM events WHERE route = 'tracking'),
steps AS (
  SELECT *, row_number() OVER w AS n,
    delivered OR coalesce(NOT lag(delivered) OVER w AND lag(location) OVER w = location, false) AS continues
  FROM scans WINDOW w AS (PARTITION BY awb ORDER BY event_instant, "partition", "offset")),
stays AS (
  SELECT location, epoch_us((SELECT min_by(e.event_instant, e.n) FROM steps e
      WHERE e.awb = s.awb AND e.n > s.n AND (e.delivered OR e.location <> s.location)) - event_instant) / 3.6e9 AS hours
  FROM steps s WHERE NOT continues)
SELECT location AS warehouse_id, count(hours) AS stays, avg(hours) AS avg_hours,
  quantile_disc(hours, 0.9) AS p90_hours, count(*) - count(hours) AS open_stays
FROM stays GROUP BY location
