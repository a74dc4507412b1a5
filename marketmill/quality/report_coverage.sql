-- uses: raw_order_items, measured_products, timed_orders
SELECT report, outcome, count(*) AS item_count, coalesce(sum(sales), 0) AS total_sales
FROM (
    SELECT price + freight_value AS sales,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN m.product_id IS NULL THEN 'unmeasured_product'
                ELSE 'included' END AS sales_by_category,
           CASE WHEN s.seller_id IS NULL THEN 'unknown_seller'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN delivered IS NULL THEN 'undelivered'
                ELSE 'included' END AS delivery_by_seller,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                ELSE 'included' END AS orders_by_state
    FROM raw_order_items i
    LEFT JOIN shop_products p ON i.product_id = p.product_id
    LEFT JOIN measured_products m ON i.product_id = m.product_id
    LEFT JOIN shop_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN timed_orders o ON i.order_id = o.order_id
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
) UNPIVOT (outcome FOR report IN (sales_by_category, delivery_by_seller, orders_by_state))
GROUP BY ALL
