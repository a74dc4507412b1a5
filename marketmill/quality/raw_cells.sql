-- uses: raw_geolocation, raw_order_items, raw_order_payments, raw_products
-- Every cell of the nine datasets as text.
SELECT 'customers' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'orders', * FROM shop_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'category_translation', * FROM shop_category_translation
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
