-- uses: raw_order_items, timed_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_unique_id,
           (max(max(purchased::DATE)) OVER () - max(purchased::DATE))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count,
           sum((price::VARCHAR::DECIMAL(28, 2) * 100)::BIGINT) / 100 AS spend
    FROM raw_order_items JOIN timed_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE price >= 0 AND purchased IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
