-- uses: delivered_cells
SELECT record_id, export_id, dataset, header_name AS column_name,
       if(kind = 'order time', 'nulled_time', 'wrong_type') AS problem, cell_text
FROM delivered_cells
WHERE NOT is_malformed AND cell_text IS NOT NULL AND value IS NULL
UNION
SELECT record_id, export_id, dataset, '', 'malformed', NULL FROM delivered_cells WHERE is_malformed
