-- Couriers with status exactly AVAILABLE in a zone some dispatch request names.
SELECT id, name, phone_number, zone, status, vehicle_type FROM couriers
WHERE status = 'AVAILABLE' AND zone IN (SELECT pickup_zone FROM dispatch_requests WHERE pickup_zone IS NOT NULL)
