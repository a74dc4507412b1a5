-- uses: export_violations, cleaned_export_cells, readable_files, csv_header_check
WITH judged AS (
    SELECT export_id, dataset, coalesce(cleaned_rows, 0) AS cleaned_rows,
           CASE WHEN header_ok IS NULL THEN 'missing'
                WHEN readable_files.export_id IS NULL THEN 'unreadable'
                WHEN invalid.export_id IS NOT NULL THEN 'invalid'
                ELSE 'accepted' END AS own_status
    FROM (SELECT export_id, unnest((SELECT list(DISTINCT dataset) FROM declared_columns)) AS dataset
          FROM (SELECT DISTINCT export_id FROM csv_header_check))
    LEFT JOIN csv_header_check USING (export_id, dataset)
    LEFT JOIN readable_files USING (export_id, dataset)
    LEFT JOIN (SELECT DISTINCT export_id, dataset FROM export_violations) invalid
        USING (export_id, dataset)
    LEFT JOIN (SELECT export_id, dataset, count(DISTINCT record_id) AS cleaned_rows
               FROM cleaned_export_cells GROUP BY ALL) USING (export_id, dataset)
)
SELECT export_id, dataset,
       CASE WHEN dataset = 'order_items'
             AND bool_or(dataset IN ('orders', 'order_payments') AND own_status <> 'accepted')
                 OVER (PARTITION BY export_id) THEN 'skipped'
            ELSE own_status END AS status,
       CASE WHEN status = 'accepted' THEN cleaned_rows END AS row_count
FROM judged
