-- Hub and status of the packages named by hub requests.
SELECT resi, warehouse_id, status FROM inbound_packages
WHERE resi IN (SELECT resi FROM hub_requests WHERE resi IS NOT NULL AND resi <> '')
