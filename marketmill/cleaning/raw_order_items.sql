SELECT * REPLACE (if(isnan(price), NULL, price) AS price,
                  if(isnan(freight_value), NULL, freight_value) AS freight_value)
FROM shop_order_items
