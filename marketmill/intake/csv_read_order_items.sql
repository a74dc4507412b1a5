-- uses: readable_rows
SELECT record_id, export_id, cell['order_id'] AS order_id,
       cell['order_item_id']::BIGINT AS order_item_id, cell['product_id'] AS product_id,
       cell['seller_id'] AS seller_id, cell['shipping_limit_date']::TIMESTAMP AS shipping_limit_date,
       cell['price']::DOUBLE AS price, cell['freight_value']::DOUBLE AS freight_value
FROM readable_rows
WHERE dataset = 'order_items'
