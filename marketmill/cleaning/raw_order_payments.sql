SELECT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value)
FROM shop_order_payments
