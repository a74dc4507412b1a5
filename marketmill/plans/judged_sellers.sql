-- uses: dim_sellers
-- The distinct rows of dim_sellers, with their number of copies and their outcome.
SELECT *, coalesce(fault, CASE
    WHEN count(*) OVER (PARTITION BY fault, seller_id) > 1 THEN 'repeated_key'
    ELSE 'loaded' END) AS outcome
FROM (
    SELECT *, CASE WHEN seller_id IS NULL OR seller_zip_code_prefix IS NULL
                     OR seller_city IS NULL OR seller_state IS NULL THEN 'not_null'
                   WHEN length(seller_id) > 50
                     OR length(seller_city) > 100
                     OR length(seller_state) > 2 THEN 'max_length' END AS fault
    FROM (SELECT *, count(*) AS copies FROM dim_sellers GROUP BY ALL)
)
