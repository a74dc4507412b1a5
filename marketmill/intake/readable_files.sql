-- uses: csv_header_check, csv_bad_cells
SELECT export_id, dataset FROM csv_header_check WHERE header_ok
EXCEPT
SELECT export_id, dataset FROM csv_bad_cells WHERE problem <> 'nulled_time'
