-- Every order newest first, ties by waybill, with its 1-based position.
SELECT row_number() OVER (ORDER BY created_at DESC, awb ASC) AS position, awb, tarif_total, distance, eta,
  status, created_at
FROM parcel_orders
