-- uses: clean_order_payments
SELECT order_id, sum(coalesce(payment_installments, 0))::BIGINT AS payment_installments
FROM clean_order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
