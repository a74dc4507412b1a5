-- uses: report_sales_by_category, report_delivery_by_seller, report_orders_by_state
SELECT report, category, seller_id, customer_state, order_count, customer_count, total_sales,
       average_order_value, avg_delivery
FROM (
    SELECT 'sales_by_category' AS report, * FROM report_sales_by_category
    UNION ALL BY NAME SELECT 'delivery_by_seller' AS report, * FROM report_delivery_by_seller
    UNION ALL BY NAME SELECT 'orders_by_state' AS report, * FROM report_orders_by_state
)
