-- Profiles of the courier ids named by courier requests.
SELECT id, name, phone_number, zone, status, vehicle_type FROM couriers
WHERE id IN (SELECT courier_id FROM courier_requests WHERE courier_id IS NOT NULL)
