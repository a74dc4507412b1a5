-- uses: clean_customers, clean_geolocation, clean_orders, clean_order_items, clean_order_payments
-- uses: clean_order_reviews, clean_products, clean_sellers, clean_category_translation
-- uses: raw_column_profile
SELECT dataset, raw_rows, raw_rows - count(row_valid) AS dropped_rows,
       count(*) FILTER (NOT row_valid) AS quarantined_rows,
       count(*) FILTER (row_valid) AS published_rows
FROM (SELECT DISTINCT dataset, row_count AS raw_rows FROM raw_column_profile)
LEFT JOIN (
    SELECT 'customers' AS dataset, row_valid FROM clean_customers
    UNION ALL SELECT 'geolocation', row_valid FROM clean_geolocation
    UNION ALL SELECT 'orders', row_valid FROM clean_orders
    UNION ALL SELECT 'order_items', row_valid FROM clean_order_items
    UNION ALL SELECT 'order_payments', row_valid FROM clean_order_payments
    UNION ALL SELECT 'order_reviews', row_valid FROM clean_order_reviews
    UNION ALL SELECT 'products', row_valid FROM clean_products
    UNION ALL SELECT 'sellers', row_valid FROM clean_sellers
    UNION ALL SELECT 'category_translation', row_valid FROM clean_category_translation
) USING (dataset)
GROUP BY dataset, raw_rows
