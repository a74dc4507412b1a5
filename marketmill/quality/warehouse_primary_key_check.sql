-- uses: warehouse_columns, dim_date, dim_customers, dim_products, dim_sellers, fact_order_items
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       sum(if(has_null, n, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1 AND NOT has_null) AS repeated_keys,
       sum(if(NOT has_null, n - 1, 0))::BIGINT AS surplus_rows,
       null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM (
    SELECT 'dim_date' AS table_name, date_id IS NULL AS has_null, count(*) AS n
    FROM dim_date GROUP BY date_id
    UNION ALL
    SELECT 'dim_customers', customer_id IS NULL, count(*) FROM dim_customers GROUP BY customer_id
    UNION ALL
    SELECT 'dim_products', product_id IS NULL, count(*) FROM dim_products GROUP BY product_id
    UNION ALL
    SELECT 'dim_sellers', seller_id IS NULL, count(*) FROM dim_sellers GROUP BY seller_id
    UNION ALL
    SELECT 'fact_order_items', order_id IS NULL OR order_item_id IS NULL, count(*)
    FROM fact_order_items GROUP BY order_id, order_item_id
)
RIGHT JOIN (SELECT DISTINCT table_name FROM warehouse_columns) USING (table_name)
GROUP BY table_name
