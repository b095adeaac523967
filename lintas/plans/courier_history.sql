-- Registrations and status changes replayed one by one per courier; every step that changes the profile is a version.
WITH RECURSIVE ids AS (
  SELECT id FROM couriers
  UNION SELECT courier_id FROM courier_requests WHERE kind = 'register' AND courier_id <> ''),
req AS (
  SELECT courier_id AS id, seq, requested_at, kind, name, phone_number, zone,
    CASE WHEN kind = 'register' AND (status IS NULL OR status = '') THEN 'AVAILABLE' ELSE status END AS status,
    vehicle_type, row_number() OVER (PARTITION BY courier_id ORDER BY seq) AS step
  FROM courier_requests
  WHERE (kind = 'register' AND courier_id <> '') OR kind = 'status'),
walk AS (
  SELECT i.id, 0 AS step, c.id IS NOT NULL AS present, CAST(NULL AS TIMESTAMP) AS since,
    c.name, c.phone_number, c.zone, c.status, c.vehicle_type
  FROM ids i LEFT JOIN couriers c ON c.id = i.id
  UNION ALL
  SELECT w.id, r.step, w.present OR r.kind = 'register', r.requested_at,
    CASE WHEN r.kind = 'register' THEN r.name ELSE w.name END,
    CASE WHEN r.kind = 'register' THEN r.phone_number ELSE w.phone_number END,
    CASE WHEN r.kind = 'register' THEN r.zone ELSE w.zone END,
    CASE WHEN r.kind = 'register' OR w.present THEN r.status ELSE w.status END,
    CASE WHEN r.kind = 'register' THEN r.vehicle_type ELSE w.vehicle_type END
  FROM walk w JOIN req r ON r.id = w.id AND r.step = w.step + 1),
changes AS (
  SELECT * FROM walk WHERE present
  WINDOW w AS (PARTITION BY id ORDER BY step)
  QUALIFY lag(step) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w
    OR phone_number IS DISTINCT FROM lag(phone_number) OVER w OR zone IS DISTINCT FROM lag(zone) OVER w
    OR status IS DISTINCT FROM lag(status) OVER w OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER w)
SELECT id, row_number() OVER v AS version, name, phone_number, zone, status, vehicle_type, since AS valid_from,
  lead(since) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY id ORDER BY step)
