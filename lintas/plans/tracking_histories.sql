-- Every scan of each waybill in one list, by time with missing times first, ties by doc_id.
SELECT resi_id, CAST(count(*) AS INTEGER) AS scan_count,
  list({'location_code': location_code, 'activity_code': activity_code, 'photo_url': photo_url,
        'timestamp': "timestamp"} ORDER BY "timestamp" ASC NULLS FIRST, doc_id) AS history
FROM tracking_logs WHERE resi_id IS NOT NULL AND resi_id <> '' GROUP BY resi_id
