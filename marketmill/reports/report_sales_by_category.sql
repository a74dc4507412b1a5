-- uses: clean_order_items_standalone, dim_products
SELECT product_category_name_english AS category, count(order_id) AS order_count,
       sum(total_price) AS total_sales, avg(total_price) AS average_order_value
FROM clean_order_items_standalone JOIN dim_products USING (product_id)
GROUP BY product_category_name, category
