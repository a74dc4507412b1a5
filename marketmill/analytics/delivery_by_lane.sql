-- uses: timed_orders
SELECT seller_state, customer_state, count(*) AS shipment_count, avg(delivery_time_days) AS avg_days,
       median(delivery_time_days) AS median_days, quantile_cont(delivery_time_days, 0.9) AS p90_days,
       count(*) FILTER (delivered::DATE > estimated::DATE) AS late_count
FROM (SELECT DISTINCT order_id, seller_id FROM shop_order_items)
JOIN timed_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN shop_sellers USING (seller_id)
WHERE delivered > purchased AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
