-- max(1, km/50 * (2 express, else 5) + 0.5 * kg), rounded half up to 2 decimals.
SELECT awb, floor(greatest(1.0, distance / 50.0 * (CASE WHEN service_type = 'EXPRESS' THEN 2.0 ELSE 5.0 END)
                                + 0.5 * package_weight) * 100 + 0.5) / 100.0 AS heuristic_hours
FROM parcel_orders
