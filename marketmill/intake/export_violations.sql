-- uses: cleaned_export_cells, declared_columns
SELECT export_id, dataset, column_name, rule, sum(n) AS violations
FROM (SELECT export_id, dataset, column_name, cell, count(*) AS n
      FROM cleaned_export_cells GROUP BY ALL)
JOIN (SELECT *, unnest(rules) AS rule FROM declared_columns) USING (dataset, column_name)
WHERE CASE rule
    WHEN 'not_null' THEN cell IS NULL
    WHEN 'unique' THEN cell IS NOT NULL AND n > 1
    WHEN 'range' THEN try_cast(cell AS DOUBLE) < low OR try_cast(cell AS DOUBLE) > high
    ELSE cell NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
END
GROUP BY ALL
