-- uses: zip_centroids
-- Each located zip prefix as a point on the unit sphere.
SELECT geolocation_zip_code_prefix AS zip,
       [cos(radians(geolocation_lat)) * cos(radians(geolocation_lng)),
        cos(radians(geolocation_lat)) * sin(radians(geolocation_lng)),
        sin(radians(geolocation_lat))] AS position
FROM zip_centroids
WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
