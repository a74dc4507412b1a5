-- uses: split_records, declared_columns
SELECT export_id, dataset, coalesce(cells, []) AS names,
       list_transform(coalesce(cells, []), lambda name:
           regexp_replace(name, '^product_(name|description)_length$', 'product_\1_lenght'))
           AS declared_names,
       declared
FROM split_records
JOIN (SELECT dataset, list(column_name) AS declared FROM declared_columns GROUP BY ALL) USING (dataset)
WHERE is_header
