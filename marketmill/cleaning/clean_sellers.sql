-- uses: title_cased_cities
SELECT seller_id, seller_zip_code_prefix, city AS seller_city, seller_state,
       count(seller_id) OVER (PARTITION BY seller_id) = 1
           AND city IS NOT NULL AND seller_state IS NOT NULL
           AND coalesce(seller_zip_code_prefix >= 1000, true) AS row_valid
FROM shop_sellers LEFT JOIN title_cased_cities ON seller_city = raw_city
