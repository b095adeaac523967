-- Charged and expected tariffs per month and service, all stored orders priced anew.
WITH o AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin(radians(recipient_lat - sender_lat) / 2), 2)
      + cos(radians(sender_lat)) * cos(radians(recipient_lat)) * pow(sin(radians(recipient_lng - sender_lng) / 2), 2))) AS km,
    greatest(package_weight, package_length * package_width * package_height / 6000.0) AS kg,
    lower(coalesce(recipient_address, '')) || '|' || lower(coalesce(recipient_city, '')) AS place
  FROM parcel_orders),
p AS (
  SELECT *, (5000.0 * (CASE WHEN kg <= 0 THEN 1.0 ELSE kg END) + 1000.0 * km)
    * (CASE service_type WHEN 'EXPRESS' THEN 1.5 WHEN 'CARGO' THEN 0.8 ELSE 1.0 END)
    * (CASE WHEN contains(place, 'kopo') THEN 1.25 WHEN contains(place, 'dayeuhkolot') THEN 1.20
            WHEN contains(place, 'rancaekek') OR contains(place, 'cibaduyut') THEN 1.15 ELSE 1.0 END)
    + (CASE WHEN has_insurance THEN 10000.0 ELSE 0.0 END) + (CASE WHEN has_packing THEN 20000.0 ELSE 0.0 END) AS price
  FROM o)
SELECT year(created_at) AS year, month(created_at) AS month_num, service_type, count(*) AS orders,
  sum(tarif_total) AS charged, sum(price) AS expected,
  coalesce(sum(price - tarif_total) FILTER (price > tarif_total), 0) AS undercharged,
  coalesce(sum(tarif_total - price) FILTER (tarif_total > price), 0) AS overcharged
FROM p GROUP BY ALL
