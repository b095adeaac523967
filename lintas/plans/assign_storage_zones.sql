-- Express packages go to the express zone with priority 100, others to the regular zone with 10.
SELECT resi, CASE WHEN is_express THEN 'ZONE_EXPRESS' ELSE 'ZONE_REGULAR' END AS storage_zone,
  CASE WHEN is_express THEN 100 ELSE 10 END AS priority
FROM inbound_packages
