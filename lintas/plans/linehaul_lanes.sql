-- Trips (created, then departed, then received manifests) per pair of hubs.
WITH h AS (SELECT DISTINCT * FROM hub_requests WHERE manifest_id <> ''),
c AS (SELECT manifest_id, min(seq) AS seq
      FROM h WHERE action = 'manifest_create' GROUP BY manifest_id),
d AS (SELECT h.manifest_id, min(h.seq) AS seq FROM h JOIN c ON c.manifest_id = h.manifest_id AND h.seq > c.seq
      WHERE action = 'manifest_depart' GROUP BY ALL),
r AS (SELECT h.manifest_id, min(h.seq) AS seq FROM h JOIN d ON d.manifest_id = h.manifest_id AND h.seq > d.seq
      WHERE action = 'manifest_receive' GROUP BY ALL),
added AS (
  SELECT h.manifest_id, count(DISTINCT resi) AS n FROM h JOIN c ON c.manifest_id = h.manifest_id AND h.seq > c.seq
  WHERE action = 'manifest_add' AND resi IN (SELECT resi FROM inbound_packages) GROUP BY ALL),
trips AS (
  SELECT hc.warehouse_id AS origin_warehouse, hr.warehouse_id AS destination_warehouse, coalesce(added.n, 0) AS n,
    epoch_us(hr.requested_at - hd.requested_at) / 3.6e9 AS hours
  FROM c JOIN d USING (manifest_id) JOIN r USING (manifest_id) LEFT JOIN added USING (manifest_id)
  JOIN h hc ON hc.seq = c.seq JOIN h hd ON hd.seq = d.seq JOIN h hr ON hr.seq = r.seq)
SELECT origin_warehouse, destination_warehouse, count(*) AS trips, sum(n) AS packages, avg(hours) AS avg_hours,
  max(hours) AS max_hours
FROM trips GROUP BY ALL
