-- uses: clean_geolocation
SELECT geolocation_zip_code_prefix, count(*) AS point_count,
       avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
FROM clean_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
