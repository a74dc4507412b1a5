-- uses: declared_columns, raw_cells
WITH counted AS (
    SELECT dataset, column_name, if(kind = 'double' AND value = '-0.0', '0.0', value) AS cell,
           count(*) AS n
    FROM raw_cells JOIN declared_columns USING (dataset, column_name)
    GROUP BY ALL
)
SELECT dataset, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (kind IN ('string', 'order time')))::INT AS max_length
FROM declared_columns LEFT JOIN counted USING (dataset, column_name)
GROUP BY ALL
