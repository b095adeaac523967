-- Every scan of a waybill with its 1-based place by time (missing times first), ties by doc_id.
SELECT doc_id, resi_id, location_code, activity_code, photo_url, "timestamp",
  row_number() OVER (PARTITION BY resi_id ORDER BY "timestamp" ASC NULLS FIRST, doc_id) AS position
FROM tracking_logs WHERE resi_id IS NOT NULL AND resi_id <> ''
