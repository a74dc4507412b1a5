-- uses: dim_date, dim_customers, dim_products, dim_sellers, fact_order_items
-- Every cell of the five warehouse tables as text.
SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sellers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
