-- uses: raw_order_items
SELECT customer_unique_id, order_id, price,
       sum(price) OVER (shopper ORDER BY shipping_limit_date NULLS LAST, order_id,
                        order_item_id NULLS LAST, price ROWS UNBOUNDED PRECEDING) AS cumulative_sales,
       sum(price) OVER shopper AS total_customer_sales,
       round_even(cumulative_sales / nullif(total_customer_sales, 0) * 100 * 100, 0) / 100
           AS percent_of_total,
       (dense_rank() OVER (shopper ORDER BY price DESC))::DOUBLE AS price_rank
FROM raw_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE price IS NOT NULL AND customer_unique_id IS NOT NULL
WINDOW shopper AS (PARTITION BY customer_unique_id)
