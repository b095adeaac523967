-- Order summaries of the waybills named by dispatch requests.
SELECT awb, tarif_total, distance, eta, status, created_at
FROM parcel_orders WHERE awb IN (SELECT order_id FROM dispatch_requests WHERE order_id IS NOT NULL)
