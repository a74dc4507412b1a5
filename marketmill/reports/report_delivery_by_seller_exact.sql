-- uses: timed_orders
SELECT sum(coalesce(trunc(delivery_time_days), 0)) / count(*) AS avg_delivery, seller_id
FROM shop_order_items JOIN timed_orders USING (order_id) SEMI JOIN shop_sellers USING (seller_id)
WHERE delivered IS NOT NULL
GROUP BY seller_id
