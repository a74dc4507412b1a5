SELECT customer_state, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE order_id IN (SELECT order_id FROM shop_order_items)
GROUP BY customer_state
