-- Instructions of the last inbound scan with a non-empty list, comma-joined as written.
WITH l AS (
  SELECT resi, instructions FROM hub_requests
  WHERE action = 'inbound' AND instructions IS NOT NULL AND len(instructions) > 0
  QUALIFY row_number() OVER (PARTITION BY resi ORDER BY seq DESC) = 1)
SELECT p.resi,
  CASE WHEN l.resi IS NOT NULL THEN array_to_string(list_transform(l.instructions, lambda x: coalesce(x, '')), ',')
       ELSE p.special_handling END AS special_handling
FROM inbound_packages p LEFT JOIN l ON l.resi = p.resi
