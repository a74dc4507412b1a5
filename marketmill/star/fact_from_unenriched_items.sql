-- uses: fact_order_items
SELECT * REPLACE (coalesce(payment_installments, 1) AS payment_installments)
FROM fact_order_items
