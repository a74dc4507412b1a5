-- uses: fact_order_items
SELECT coalesce(purchase_date_id // 100, 0) AS purchase_month, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(total_price), 0) AS total_sales
FROM fact_order_items
GROUP BY ALL
