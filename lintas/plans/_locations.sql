cities AS (
  SELECT raw_city, CASE WHEN raw_city IS NULL OR raw_city = '' THEN 'Unknown' ELSE raw_city END AS t
  FROM (SELECT DISTINCT raw_city FROM (SELECT sender_city AS raw_city FROM parcel_orders
                                       UNION ALL SELECT recipient_city FROM parcel_orders))),
cities_m AS (SELECT raw_city, t, upper(regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS m FROM cities),
locations AS (
  SELECT raw_city,
    CASE m WHEN 'BANDUNG' THEN 'Jawa Barat' WHEN 'JAKARTA' THEN 'DKI Jakarta' WHEN 'SURABAYA' THEN 'Jawa Timur'
      ELSE (CASE WHEN contains(m, 'BDG') OR contains(m, 'BANDUNG') THEN 'Jawa Barat' ELSE 'Unknown' END) END
      AS province,
    CASE m WHEN 'BANDUNG' THEN 'Kota Bandung' WHEN 'JAKARTA' THEN 'Kota Jakarta Selatan'
      WHEN 'SURABAYA' THEN 'Kota Surabaya'
      ELSE (CASE WHEN list_contains(regexp_split_to_array(m, '[\s\pZ]+'), 'KOTA') THEN t ELSE 'Kota ' || t END) END
      AS city_kabupaten,
    CASE m WHEN 'BANDUNG' THEN 'Coblong' WHEN 'JAKARTA' THEN 'Kebayoran Baru' WHEN 'SURABAYA' THEN 'Gubeng'
      ELSE 'Unknown' END AS district_kecamatan,
    CASE m WHEN 'BANDUNG' THEN 'Dago' WHEN 'JAKARTA' THEN 'Selong' WHEN 'SURABAYA' THEN 'Gubeng'
      ELSE 'Unknown' END AS subdistrict_kelurahan
  FROM cities_m)
