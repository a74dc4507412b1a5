-- uses: raw_products
SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name)
FROM raw_products
WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
  AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
