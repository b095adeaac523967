-- Last location request of each courier id (unchecked), stamped with the server time.
SELECT courier_id, latitude, longitude, requested_at AS updated_at
FROM courier_requests WHERE kind = 'location'
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY seq DESC) = 1
