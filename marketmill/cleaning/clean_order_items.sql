-- uses: clean_order_items_standalone, timed_orders, installments_per_order
SELECT items.* EXCLUDE (row_valid), delivery_time_days, payment_installments, row_valid
FROM clean_order_items_standalone items
LEFT JOIN timed_orders USING (order_id)
LEFT JOIN installments_per_order USING (order_id)
