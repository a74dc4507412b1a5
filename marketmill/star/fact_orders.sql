-- uses: timed_orders, raw_order_items, raw_order_payments, installments_per_order
-- uses: clean_order_reviews
SELECT order_id, customer_id, order_status,
       strftime(purchased, '%Y%m%d')::INT AS purchase_date_id,
       coalesce(strftime(delivered, '%Y%m%d')::INT, 0) AS delivery_date_id,
       coalesce(trunc(delivery_time_days)::INT, 0) AS delivery_time,
       (SELECT count(*) FROM raw_order_items WHERE order_id = o.order_id) AS item_count,
       (SELECT sum(price + freight_value) FROM raw_order_items WHERE order_id = o.order_id)
           AS total_price,
       (SELECT count(*) FROM raw_order_payments WHERE order_id = o.order_id) AS payment_count,
       (SELECT sum(p.payment_value) FROM raw_order_payments p WHERE order_id = o.order_id)
           AS payment_value,
       payment_installments,
       (SELECT count(*) FROM clean_order_reviews
        WHERE order_id = o.order_id AND review_score BETWEEN 1 AND 5) AS review_count,
       (SELECT avg(review_score) FROM clean_order_reviews
        WHERE order_id = o.order_id AND review_score BETWEEN 1 AND 5) AS avg_review_score
FROM timed_orders o LEFT JOIN installments_per_order USING (order_id)
