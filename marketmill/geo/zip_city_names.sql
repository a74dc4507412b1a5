-- uses: clean_geolocation
SELECT geolocation_zip_code_prefix, first(city ORDER BY n DESC, city) AS city, max(n) AS city_rows,
       sum(n)::BIGINT AS total_rows, count(*) AS spelling_count
FROM (
    SELECT geolocation_zip_code_prefix,
           trim(regexp_replace(geolocation_city, ' +', ' ', 'g'), ' ') AS city, count(*) AS n
    FROM clean_geolocation
    GROUP BY ALL
)
WHERE geolocation_zip_code_prefix IS NOT NULL AND city <> ''
GROUP BY geolocation_zip_code_prefix
