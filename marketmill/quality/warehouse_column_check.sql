-- uses: warehouse_columns, warehouse_cells
SELECT table_name, column_name, rule, count(cell.column_name) AS checked_rows,
       count(cell.column_name) FILTER (if(rule = 'not_null', value IS NULL, length(value) > longest))
           AS violations
FROM (
    SELECT *, 'not_null' AS rule, NULL AS longest
    FROM warehouse_columns
    WHERE (table_name <> 'dim_products' OR column_name = 'product_id')
      AND column_name NOT IN ('geolocation_lat', 'geolocation_lng', 'delivery_date_id',
                              'delivery_time', 'payment_installments')
    UNION ALL
    SELECT *, 'max_length',
           CASE WHEN regexp_matches(column_name, '(order|product|seller|customer|unique)_id') THEN 50
                WHEN regexp_matches(column_name, '_city|category_name') THEN 100
                WHEN regexp_matches(column_name, '_state') THEN 2 END AS longest
    FROM warehouse_columns
    WHERE longest IS NOT NULL
)
LEFT JOIN warehouse_cells cell USING (table_name, column_name)
GROUP BY ALL
