-- uses: clean_customers
SELECT * EXCLUDE (row_valid), NULL::DOUBLE AS geolocation_lat, NULL::DOUBLE AS geolocation_lng
FROM clean_customers
