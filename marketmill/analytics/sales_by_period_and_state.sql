-- uses: raw_order_items, timed_orders
SELECT period, grouping(state) = 1 AS all_states, coalesce(state, 'all') AS customer_state,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS shopper_count,
       coalesce(sum(sales), 0) AS total_sales,
       coalesce(sum(sales) FILTER (isodow(purchased) >= 6), 0) AS weekend_sales
FROM (
    SELECT order_id, customer_unique_id, customer_state AS state, purchased,
           price + freight_value AS sales,
           unnest([strftime(purchased, '%Y-%m'), strftime(purchased, '%Y-Q') || quarter(purchased),
                   strftime(purchased, '%Y'), 'all']) AS period
    FROM raw_order_items JOIN timed_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE purchased IS NOT NULL AND customer_state IS NOT NULL
)
GROUP BY GROUPING SETS ((period, state), (period))
