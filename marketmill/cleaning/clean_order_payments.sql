-- uses: raw_order_payments
SELECT *,
       order_id IS NOT NULL AND coalesce(payment_value >= 0, false)
           AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
           AND coalesce(payment_sequential >= 1, true)
           AND coalesce(payment_installments >= 1, true) AS row_valid
FROM (
    SELECT * REPLACE (coalesce(payment_type, 'not_defined') AS payment_type,
                      if(payment_installments = 0, 1, payment_installments) AS payment_installments)
    FROM raw_order_payments
)
