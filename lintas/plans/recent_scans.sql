-- The newest 100 scans (missing times last, ties by doc_id) with their positions.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, doc_id) AS INTEGER) AS position,
  doc_id, resi_id, location_code, activity_code, photo_url, "timestamp"
FROM tracking_logs ORDER BY "timestamp" DESC NULLS LAST, doc_id LIMIT 100
