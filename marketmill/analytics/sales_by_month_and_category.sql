-- uses: raw_order_items, measured_products, timed_orders
WITH monthly AS (
    SELECT product_category_name, date_trunc('month', purchased)::DATE AS month_start,
           count(*) AS item_count, coalesce(sum(price + freight_value), 0) AS total_sales
    FROM raw_order_items JOIN measured_products USING (product_id) JOIN timed_orders USING (order_id)
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.total_sales / nullif(previous.total_sales, 0) AS ratio_to_previous,
       sum(this.total_sales) OVER (PARTITION BY this.product_category_name, year(this.month_start)
                                   ORDER BY this.month_start) AS year_to_date_sales
FROM monthly this
LEFT JOIN monthly previous ON previous.product_category_name = this.product_category_name
                          AND previous.month_start = this.month_start - INTERVAL 1 MONTH
