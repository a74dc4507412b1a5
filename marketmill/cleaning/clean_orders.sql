SELECT *,
       count(order_id) OVER (PARTITION BY order_id) = 1
           AND customer_id IS NOT NULL AND order_status IS NOT NULL
           AND order_purchase_timestamp IS NOT NULL
           AND order_estimated_delivery_date IS NOT NULL AS row_valid
FROM (
    -- A time is real and well written if it reads back as the same text.
    SELECT order_id, customer_id, order_status,
           CASE WHEN length(COLUMNS('_(timestamp|at|date)$')) = 19
                 AND try_cast(COLUMNS('_(timestamp|at|date)$') AS TIMESTAMP)::VARCHAR
                     = COLUMNS('_(timestamp|at|date)$')
                THEN try_cast(COLUMNS('_(timestamp|at|date)$') AS TIMESTAMP) END
    FROM shop_orders
)
