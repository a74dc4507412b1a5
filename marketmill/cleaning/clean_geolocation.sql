-- uses: raw_geolocation, title_cased_cities
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, city AS geolocation_city,
       geolocation_state,
       coalesce(geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180, false)
           AND city IS NOT NULL AND geolocation_state IS NOT NULL
           AND coalesce(geolocation_zip_code_prefix >= 1000, true) AS row_valid
FROM (SELECT DISTINCT * FROM raw_geolocation)
LEFT JOIN title_cased_cities ON geolocation_city = raw_city
