-- Snapshot after the last registration of each non-empty id replaces its whole profile.
WITH r AS (
  SELECT courier_id AS id, name, phone_number, zone,
    CASE WHEN status IS NULL OR status = '' THEN 'AVAILABLE' ELSE status END AS status, vehicle_type
  FROM courier_requests WHERE kind = 'register' AND courier_id <> ''
  QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY seq DESC) = 1)
SELECT coalesce(r.id, c.id) AS id,
  CASE WHEN r.id IS NOT NULL THEN r.name ELSE c.name END AS name,
  CASE WHEN r.id IS NOT NULL THEN r.phone_number ELSE c.phone_number END AS phone_number,
  CASE WHEN r.id IS NOT NULL THEN r.zone ELSE c.zone END AS zone,
  CASE WHEN r.id IS NOT NULL THEN r.status ELSE c.status END AS status,
  CASE WHEN r.id IS NOT NULL THEN r.vehicle_type ELSE c.vehicle_type END AS vehicle_type
FROM couriers c FULL OUTER JOIN r ON c.id = r.id
