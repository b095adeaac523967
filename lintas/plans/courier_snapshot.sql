-- Registrations and status changes applied one by one in seq order, written as a recursive replay
-- per courier: a change counts only once the id exists (snapshot or an earlier registration).
WITH RECURSIVE ids AS (
  SELECT id FROM couriers
  UNION SELECT courier_id FROM courier_requests WHERE kind = 'register' AND courier_id <> ''),
req AS (
  SELECT courier_id AS id, seq, kind, name, phone_number, zone,
    CASE WHEN kind = 'register' AND (status IS NULL OR status = '') THEN 'AVAILABLE' ELSE status END AS status,
    vehicle_type,
    row_number() OVER (PARTITION BY courier_id ORDER BY seq) AS step
  FROM courier_requests
  WHERE (kind = 'register' AND courier_id <> '') OR kind = 'status'),
walk AS (
  SELECT i.id, 0 AS step, c.id IS NOT NULL AS present, c.name, c.phone_number, c.zone, c.status, c.vehicle_type
  FROM ids i LEFT JOIN couriers c ON c.id = i.id
  UNION ALL
  SELECT w.id, r.step,
    w.present OR r.kind = 'register',
    CASE WHEN r.kind = 'register' THEN r.name ELSE w.name END,
    CASE WHEN r.kind = 'register' THEN r.phone_number ELSE w.phone_number END,
    CASE WHEN r.kind = 'register' THEN r.zone ELSE w.zone END,
    CASE WHEN r.kind = 'register' OR w.present THEN r.status ELSE w.status END,
    CASE WHEN r.kind = 'register' THEN r.vehicle_type ELSE w.vehicle_type END
  FROM walk w JOIN req r ON r.id = w.id AND r.step = w.step + 1)
SELECT id, name, phone_number, zone, status, vehicle_type FROM walk
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
