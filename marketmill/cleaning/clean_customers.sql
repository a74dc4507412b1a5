-- uses: title_cased_cities
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, city AS customer_city,
       customer_state,
       count(customer_id) OVER (PARTITION BY customer_id) = 1
           AND customer_unique_id IS NOT NULL AND city IS NOT NULL AND customer_state IS NOT NULL
           AND coalesce(customer_zip_code_prefix >= 1000, true) AS row_valid
FROM shop_customers LEFT JOIN title_cased_cities ON customer_city = raw_city
