-- Packages scanned inbound are AT_HUB and keep their stored hub.
SELECT p.resi, p.warehouse_id,
  CASE WHEN p.resi IN (SELECT resi FROM hub_requests WHERE action = 'inbound' AND resi IS NOT NULL)
       THEN 'AT_HUB' ELSE p.status END AS status,
  p.is_express, p.special_handling
FROM inbound_packages p
