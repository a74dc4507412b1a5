-- uses: warehouse_cells
SELECT column_name, count(*) FILTER (outcome = 'matched') AS matched_rows,
       count(*) FILTER (outcome = 'null') AS null_rows,
       count(*) FILTER (outcome = 'placeholder') AS placeholder_rows,
       count(*) FILTER (outcome = 'orphan') AS orphan_rows,
       count(DISTINCT value) FILTER (outcome = 'orphan') AS orphan_keys
FROM unnest(['product_id', 'seller_id', 'customer_id', 'purchase_date_id', 'delivery_date_id'])
    foreign_keys(column_name)
LEFT JOIN (
    SELECT fact.column_name, fact.value,
           CASE WHEN fact.value IS NULL THEN 'null'
                WHEN fact.column_name = 'delivery_date_id' AND fact.value = '0' THEN 'placeholder'
                WHEN dimension.value IS NOT NULL THEN 'matched'
                ELSE 'orphan' END AS outcome
    FROM warehouse_cells fact
    LEFT JOIN (SELECT DISTINCT column_name, value FROM warehouse_cells
               WHERE table_name <> 'fact_order_items') dimension
        ON dimension.value = fact.value
       AND dimension.column_name = regexp_replace(fact.column_name, 'purchase_|delivery_', '')
    WHERE fact.table_name = 'fact_order_items'
) USING (column_name)
GROUP BY column_name
