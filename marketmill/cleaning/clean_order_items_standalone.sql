-- uses: raw_order_items
SELECT *, price + freight_value AS total_price, price - freight_value AS profit_margin,
       order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
           AND shipping_limit_date IS NOT NULL AND coalesce(order_item_id >= 1, true)
           AND coalesce(price >= 0 AND freight_value >= 0, false) AS row_valid
FROM raw_order_items
