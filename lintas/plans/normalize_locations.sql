-- Each distinct sender or recipient city with its province, city, district and subdistrict.
WITH {{locations}}
SELECT raw_city, province, city_kabupaten, district_kecamatan, subdistrict_kelurahan FROM locations
