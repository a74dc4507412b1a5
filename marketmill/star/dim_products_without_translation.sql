-- uses: clean_products
SELECT * EXCLUDE (row_valid), 'Unknown' AS product_category_name_english
FROM clean_products
