-- uses: raw_order_items, measured_products
SELECT product_category_name, count(*) AS order_count, avg(value) AS average_order_value,
       median(value) AS median_order_value, avg(items) AS items_per_order
FROM (
    SELECT product_category_name, order_id, sum(price + freight_value) AS value, count(*) AS items
    FROM raw_order_items JOIN measured_products USING (product_id)
    WHERE order_id IS NOT NULL AND price + freight_value IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
