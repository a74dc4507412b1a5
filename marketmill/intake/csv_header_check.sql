-- uses: file_headers, split_records
SELECT export_id, dataset,
       (len(declared) - len(list_intersect(declared, declared_names)))::INT AS missing_count,
       (len(names) - len(list_intersect(declared, declared_names)))::INT AS extra_count,
       missing_count = 0 AND extra_count = 0 AS header_ok, data_records
FROM file_headers
JOIN (SELECT export_id, dataset, count(*) - 1 AS data_records FROM split_records GROUP BY ALL)
    USING (export_id, dataset)
