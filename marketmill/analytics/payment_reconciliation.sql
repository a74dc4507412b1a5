-- uses: raw_order_items, raw_order_payments
SELECT order_id, item_cents, paid_cents, paid_cents - item_cents AS difference_cents,
       CASE WHEN item_cents IS NULL THEN 'no_items'
            WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN paid_cents = item_cents THEN 'matched'
            WHEN paid_cents > item_cents THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM (SELECT order_id,
             (100 * sum(coalesce(price::VARCHAR::DECIMAL(28, 2), 0)
                        + coalesce(freight_value::VARCHAR::DECIMAL(28, 2), 0)))::BIGINT AS item_cents
      FROM raw_order_items GROUP BY ALL)
FULL JOIN (SELECT order_id,
                  (100 * sum(coalesce(payment_value::VARCHAR::DECIMAL(28, 2), 0)))::BIGINT AS paid_cents
           FROM raw_order_payments GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL
