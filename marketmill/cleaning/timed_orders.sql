-- uses: clean_orders
-- Orders with short names for their times, and their delivery days.
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchased,
       order_approved_at AS approved, order_delivered_carrier_date AS handed_over,
       order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated,
       date_diff('second', purchased, delivered) / 86400 AS delivery_time_days
FROM clean_orders
