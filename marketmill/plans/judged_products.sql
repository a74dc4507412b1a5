-- uses: dim_products
-- The distinct rows of dim_products, with their number of copies and their outcome.
SELECT *, coalesce(fault, CASE
    WHEN count(*) OVER (PARTITION BY fault, product_id) > 1 THEN 'repeated_key'
    ELSE 'loaded' END) AS outcome
FROM (
    SELECT *, CASE WHEN product_id IS NULL THEN 'not_null'
                   WHEN length(product_id) > 50
                     OR length(product_category_name) > 100
                     OR length(product_category_name_english) > 100 THEN 'max_length' END AS fault
    FROM (SELECT *, count(*) AS copies FROM dim_products GROUP BY ALL)
)
