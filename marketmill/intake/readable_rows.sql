-- uses: delivered_cells, readable_files
SELECT record_id, export_id, dataset,
       map(list(column_name ORDER BY column_name), list(value ORDER BY column_name)) AS cell
FROM delivered_cells SEMI JOIN readable_files USING (export_id, dataset)
GROUP BY ALL
