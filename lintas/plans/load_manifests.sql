-- Each add: unknown_manifest, unknown_package, duplicate of an earlier accepted pair, or added.
WITH c AS (SELECT manifest_id, min(seq) AS created_seq FROM hub_requests WHERE action = 'manifest_create'
           GROUP BY manifest_id),
a AS (
  SELECT h.request_id, h.seq, h.manifest_id, h.resi,
    coalesce(c.created_seq < h.seq, false) AS manifest_ok,
    h.resi IN (SELECT resi FROM inbound_packages) AS package_ok
  FROM hub_requests h LEFT JOIN c ON c.manifest_id = h.manifest_id
  WHERE h.action = 'manifest_add'),
f AS (SELECT manifest_id, resi, min(seq) AS first_seq FROM a WHERE manifest_ok AND coalesce(package_ok, false)
      GROUP BY manifest_id, resi)
SELECT a.request_id, a.manifest_id, a.resi,
  CASE WHEN NOT a.manifest_ok THEN 'unknown_manifest'
       WHEN NOT coalesce(a.package_ok, false) THEN 'unknown_package'
       WHEN a.seq > f.first_seq THEN 'duplicate' ELSE 'added' END AS outcome
FROM a LEFT JOIN f ON f.manifest_id = a.manifest_id AND f.resi = a.resi
