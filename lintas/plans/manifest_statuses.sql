-- Status set by the last finalize/depart/receive after creation, else CREATED.
WITH c AS (SELECT manifest_id, min(seq) AS created_seq FROM hub_requests WHERE action = 'manifest_create'
           GROUP BY manifest_id),
a AS (
  SELECT h.manifest_id,
    CASE h.action WHEN 'manifest_finalize' THEN 'FINALIZED' WHEN 'manifest_depart' THEN 'DEPARTED'
                  ELSE 'ARRIVED' END AS status
  FROM hub_requests h JOIN c ON c.manifest_id = h.manifest_id AND h.seq > c.created_seq
  WHERE h.action IN ('manifest_finalize', 'manifest_depart', 'manifest_receive')
  QUALIFY row_number() OVER (PARTITION BY h.manifest_id ORDER BY h.seq DESC) = 1)
SELECT c.manifest_id, coalesce(a.status, 'CREATED') AS status FROM c LEFT JOIN a USING (manifest_id)
