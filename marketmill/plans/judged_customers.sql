-- uses: dim_customers
-- The distinct rows of dim_customers, with their number of copies and their outcome.
SELECT *, coalesce(fault, CASE
    WHEN count(*) OVER (PARTITION BY fault, customer_id) > 1 THEN 'repeated_key'
    ELSE 'loaded' END) AS outcome
FROM (
    SELECT *, CASE WHEN customer_id IS NULL OR customer_unique_id IS NULL
                     OR customer_zip_code_prefix IS NULL OR customer_city IS NULL
                     OR customer_state IS NULL THEN 'not_null'
                   WHEN length(customer_id) > 50
                     OR length(customer_unique_id) > 50
                     OR length(customer_city) > 100
                     OR length(customer_state) > 2 THEN 'max_length' END AS fault
    FROM (SELECT *, count(*) AS copies FROM dim_customers GROUP BY ALL)
)
