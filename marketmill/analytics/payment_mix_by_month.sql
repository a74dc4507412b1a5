-- uses: clean_order_payments, timed_orders
SELECT date_trunc('month', purchased)::DATE AS month_start, payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0) AS total_paid,
       total_paid / nullif(sum(total_paid) OVER (PARTITION BY month_start), 0) AS month_share,
       avg(payment_installments) AS avg_installments
FROM clean_order_payments JOIN timed_orders USING (order_id)
WHERE purchased IS NOT NULL
GROUP BY month_start, payment_type
