-- uses: export_violations, readable_files, declared_columns
SELECT dataset, replace(column_name, 'lenght', 'length') AS column_name, rule,
       coalesce(any_value(files), 0) AS checked_files, count(export_id) AS failed_files,
       coalesce(sum(violations), 0)::BIGINT AS violations
FROM (SELECT dataset, column_name, unnest(rules) AS rule FROM declared_columns)
LEFT JOIN (SELECT dataset, count(*) AS files FROM readable_files GROUP BY ALL) USING (dataset)
LEFT JOIN export_violations USING (dataset, column_name, rule)
GROUP BY ALL
