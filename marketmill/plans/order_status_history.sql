SELECT order_id, (row_number() OVER in_order)::INT AS version, order_status,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM (SELECT DISTINCT order_id, order_status, updated_at, update_id
          FROM shop_order_updates WHERE order_status IS NOT NULL)
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)
)
WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at, update_id)
