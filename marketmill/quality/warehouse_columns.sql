-- Every column of the five warehouse tables.
SELECT table_name, unnest(names) AS column_name
FROM (VALUES
    ('dim_date', ['date', 'date_id', 'year', 'month', 'day', 'quarter', 'day_of_week',
                  'is_weekend']),
    ('dim_customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
                       'customer_city', 'customer_state', 'geolocation_lat', 'geolocation_lng']),
    ('dim_products', ['product_id', 'product_category_name', 'product_name_length',
                      'product_description_length', 'product_photos_qty', 'product_weight_g',
                      'product_length_cm', 'product_height_cm', 'product_width_cm',
                      'product_category_name_english']),
    ('dim_sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
    ('fact_order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'customer_id',
                          'purchase_date_id', 'delivery_date_id', 'price', 'freight_value',
                          'total_price', 'profit_margin', 'delivery_time', 'payment_installments'])
) declared(table_name, names)
