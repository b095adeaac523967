-- The order.created envelope of every booked order.
SELECT awb AS key, 'EVT-ORD-' || awb AS event_id, 'order.created' AS event_type,
  coalesce(sender_email, '') AS user_id, awb, created_at AS occurred_at, MAP {'status': status} AS metadata
FROM parcel_orders
