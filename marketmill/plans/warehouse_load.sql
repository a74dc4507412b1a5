-- uses: warehouse_columns, warehouse_cells
SELECT table_name, column_name, count(cell.column_name) AS row_count,
       count(cell.column_name) - count(value) AS null_count,
       CASE WHEN NOT regexp_matches(column_name, '_lat$|_lng$|_length$|price|freight|margin')
            THEN count(DISTINCT value) END AS distinct_count
FROM warehouse_columns LEFT JOIN warehouse_cells cell USING (table_name, column_name)
GROUP BY table_name, column_name
