-- uses: raw_order_items, timed_orders, clean_order_reviews
WITH shipments AS (
    SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM raw_order_items GROUP BY ALL
)
SELECT seller_id, coalesce(items, 0) AS item_count, coalesce(orders, 0) AS order_count,
       coalesce(sales, 0) AS total_sales, coalesce(late, 0) AS late_handovers,
       avg_delivery_days, avg_review_score
FROM shop_sellers
LEFT JOIN (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
                  sum(price + freight_value) AS sales
           FROM raw_order_items GROUP BY ALL) USING (seller_id)
LEFT JOIN (SELECT seller_id, count(*) FILTER (handed_over > deadline) AS late,
                  avg(delivery_time_days) FILTER (delivered > purchased) AS avg_delivery_days
           FROM shipments JOIN timed_orders USING (order_id) GROUP BY ALL) USING (seller_id)
LEFT JOIN (SELECT seller_id, avg(review_score) AS avg_review_score
           FROM shipments JOIN clean_order_reviews USING (order_id)
           WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL) USING (seller_id)
