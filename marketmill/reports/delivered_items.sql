-- uses: measured_products, timed_orders
SELECT order_id, product_id, product_category_name, delivery_time_days, purchased
FROM shop_order_items JOIN measured_products USING (product_id) JOIN timed_orders USING (order_id)
WHERE delivered > purchased
