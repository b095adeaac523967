-- Haversine distance (earth radius 6371 km) between sender and recipient; missing coordinates are 0.
WITH p AS (
  SELECT request_id,
    radians(coalesce(sender.coordinate.latitude, 0.0)) AS p1,
    radians(coalesce(recipient.coordinate.latitude, 0.0)) AS p2,
    radians(coalesce(recipient.coordinate.longitude, 0.0)) - radians(coalesce(sender.coordinate.longitude, 0.0)) AS dl
  FROM order_requests),
a AS (SELECT request_id, pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2) AS a FROM p)
SELECT request_id, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km FROM a
