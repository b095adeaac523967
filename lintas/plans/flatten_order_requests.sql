-- Booking requests as flat order columns; absent values read as '', 0.0 or false.
SELECT request_id, requested_at,
  coalesce(sender.name, '') AS sender_name, coalesce(sender.phone, '') AS sender_phone,
  coalesce(sender.email, '') AS sender_email, coalesce(sender.full_address, '') AS sender_address,
  coalesce(sender.city, '') AS sender_city,
  coalesce(sender.coordinate.latitude, 0.0) AS sender_lat, coalesce(sender.coordinate.longitude, 0.0) AS sender_lng,
  coalesce(recipient.name, '') AS recipient_name, coalesce(recipient.phone, '') AS recipient_phone,
  coalesce(recipient.email, '') AS recipient_email, coalesce(recipient.full_address, '') AS recipient_address,
  coalesce(recipient.city, '') AS recipient_city,
  coalesce(recipient.coordinate.latitude, 0.0) AS recipient_lat,
  coalesce(recipient.coordinate.longitude, 0.0) AS recipient_lng,
  coalesce(package.length, 0.0) AS package_length, coalesce(package.width, 0.0) AS package_width,
  coalesce(package.height, 0.0) AS package_height, coalesce(package.actual_weight, 0.0) AS package_weight,
  coalesce(package.volumetric_weight, 0.0) AS package_volumetric_weight,
  coalesce(service_type, '') AS service_type, coalesce(has_insurance, false) AS has_insurance,
  coalesce(has_packing, false) AS has_packing
FROM order_requests
