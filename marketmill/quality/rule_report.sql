-- uses: declared_columns, raw_cells
WITH counted AS (
    SELECT dataset, column_name,
           CASE WHEN kind <> 'order time'
                  OR (length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR = value)
                THEN value END AS cell,
           count(*) AS n
    FROM raw_cells JOIN declared_columns USING (dataset, column_name)
    GROUP BY ALL
)
SELECT dataset, column_name, rule, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       coalesce(sum(n) FILTER (CASE rule
           WHEN 'not_null' THEN cell IS NULL
           WHEN 'unique' THEN cell IS NOT NULL AND n > 1
           WHEN 'range' THEN try_cast(cell AS DOUBLE) < low OR try_cast(cell AS DOUBLE) > high
           ELSE cell NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
       END), 0)::BIGINT AS violations
FROM (SELECT *, unnest(rules) AS rule FROM declared_columns)
LEFT JOIN counted USING (dataset, column_name)
GROUP BY ALL
