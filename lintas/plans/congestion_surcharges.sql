-- Highest factor of the congested areas found in the lower-cased recipient address or city.
WITH r AS (
  SELECT request_id, lower(coalesce(recipient.full_address, '')) AS a, lower(coalesce(recipient.city, '')) AS c
  FROM order_requests)
SELECT request_id, greatest(1.0,
  CASE WHEN contains(a, 'kopo') OR contains(c, 'kopo') THEN 1.25 ELSE 1.0 END,
  CASE WHEN contains(a, 'dayeuhkolot') OR contains(c, 'dayeuhkolot') THEN 1.20 ELSE 1.0 END,
  CASE WHEN contains(a, 'rancaekek') OR contains(c, 'rancaekek') THEN 1.15 ELSE 1.0 END,
  CASE WHEN contains(a, 'cibaduyut') OR contains(c, 'cibaduyut') THEN 1.15 ELSE 1.0 END) AS congestion_factor
FROM r
