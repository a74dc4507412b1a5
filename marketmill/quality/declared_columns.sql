-- Every column of the nine datasets, with its type and rules.
SELECT *
FROM (VALUES
    ('customers', 'customer_id', 'string', ['not_null', 'unique'], NULL, NULL),
    ('customers', 'customer_unique_id', 'string', ['not_null'], NULL, NULL),
    ('customers', 'customer_zip_code_prefix', 'bigint', ['range'], 1000, NULL),
    ('customers', 'customer_city', 'string', ['not_null'], NULL, NULL),
    ('customers', 'customer_state', 'string', ['not_null'], NULL, NULL),
    ('geolocation', 'geolocation_zip_code_prefix', 'bigint', ['range'], 1000, NULL),
    ('geolocation', 'geolocation_lat', 'double', ['not_null', 'range'], -90, 90),
    ('geolocation', 'geolocation_lng', 'double', ['not_null', 'range'], -180, 180),
    ('geolocation', 'geolocation_city', 'string', ['not_null'], NULL, NULL),
    ('geolocation', 'geolocation_state', 'string', ['not_null'], NULL, NULL),
    ('orders', 'order_id', 'string', ['not_null', 'unique'], NULL, NULL),
    ('orders', 'customer_id', 'string', ['not_null'], NULL, NULL),
    ('orders', 'order_status', 'string', ['not_null'], NULL, NULL),
    ('orders', 'order_purchase_timestamp', 'order time', ['not_null'], NULL, NULL),
    ('orders', 'order_approved_at', 'order time', [], NULL, NULL),
    ('orders', 'order_delivered_carrier_date', 'order time', [], NULL, NULL),
    ('orders', 'order_delivered_customer_date', 'order time', [], NULL, NULL),
    ('orders', 'order_estimated_delivery_date', 'order time', ['not_null'], NULL, NULL),
    ('order_items', 'order_id', 'string', ['not_null'], NULL, NULL),
    ('order_items', 'order_item_id', 'bigint', ['range'], 1, NULL),
    ('order_items', 'product_id', 'string', ['not_null'], NULL, NULL),
    ('order_items', 'seller_id', 'string', ['not_null'], NULL, NULL),
    ('order_items', 'shipping_limit_date', 'timestamp', ['not_null'], NULL, NULL),
    ('order_items', 'price', 'double', ['not_null', 'range'], 0, NULL),
    ('order_items', 'freight_value', 'double', ['not_null', 'range'], 0, NULL),
    ('order_payments', 'order_id', 'string', ['not_null'], NULL, NULL),
    ('order_payments', 'payment_sequential', 'bigint', ['range'], 1, NULL),
    ('order_payments', 'payment_type', 'string', ['not_null', 'allowed'], NULL, NULL),
    ('order_payments', 'payment_installments', 'bigint', ['range'], 1, NULL),
    ('order_payments', 'payment_value', 'double', ['not_null', 'range'], 0, NULL),
    ('order_reviews', 'review_id', 'string', ['not_null', 'unique'], NULL, NULL),
    ('order_reviews', 'order_id', 'string', ['not_null'], NULL, NULL),
    ('order_reviews', 'review_score', 'bigint', ['range'], 1, 5),
    ('order_reviews', 'review_comment_title', 'string', [], NULL, NULL),
    ('order_reviews', 'review_comment_message', 'string', [], NULL, NULL),
    ('order_reviews', 'review_creation_date', 'timestamp', ['not_null'], NULL, NULL),
    ('order_reviews', 'review_answer_timestamp', 'timestamp', [], NULL, NULL),
    ('products', 'product_id', 'string', ['not_null', 'unique'], NULL, NULL),
    ('products', 'product_category_name', 'string', [], NULL, NULL),
    ('products', 'product_name_lenght', 'double', ['range'], 0, NULL),
    ('products', 'product_description_lenght', 'double', ['range'], 0, NULL),
    ('products', 'product_photos_qty', 'bigint', ['range'], 0, NULL),
    ('products', 'product_weight_g', 'bigint', ['range'], 0, NULL),
    ('products', 'product_length_cm', 'bigint', ['range'], 0, NULL),
    ('products', 'product_height_cm', 'bigint', ['range'], 0, NULL),
    ('products', 'product_width_cm', 'bigint', ['range'], 0, NULL),
    ('sellers', 'seller_id', 'string', ['not_null', 'unique'], NULL, NULL),
    ('sellers', 'seller_zip_code_prefix', 'bigint', ['range'], 1000, NULL),
    ('sellers', 'seller_city', 'string', ['not_null'], NULL, NULL),
    ('sellers', 'seller_state', 'string', ['not_null'], NULL, NULL),
    ('category_translation', 'product_category_name', 'string', ['not_null', 'unique'], NULL, NULL),
    ('category_translation', 'product_category_name_english', 'string', ['not_null'], NULL, NULL)
) AS declared (dataset, column_name, kind, rules, low, high)
