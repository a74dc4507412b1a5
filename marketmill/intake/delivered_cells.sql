-- uses: csv_header_check, file_headers, split_records, declared_columns
-- Every cell of the files whose header is right; `value` is the typed cell written back as text.
SELECT *,
       CASE WHEN kind = 'string' THEN cell_text
            WHEN kind = 'bigint' AND regexp_full_match(cell_text, '[-+]?[0-9]+(\.0*)?')
                THEN try_cast(split_part(cell_text, '.', 1) AS BIGINT)::VARCHAR
            WHEN kind = 'double'
             AND regexp_full_match(cell_text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                THEN (try_cast(cell_text AS DOUBLE) + 0.0)::VARCHAR
            WHEN kind IN ('timestamp', 'order time') AND length(cell_text) = 19
             AND try_cast(cell_text AS TIMESTAMP)::VARCHAR = cell_text THEN cell_text
       END AS value
FROM (
    SELECT record_id, export_id, dataset, column_name, kind,
           names[list_position(declared_names, column_name)] AS header_name,
           cells IS NULL OR len(cells) > len(names) AS is_malformed,
           cells[list_position(declared_names, column_name)] AS written,
           CASE WHEN written NOT IN (
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN written END AS cell_text
    FROM split_records
    JOIN file_headers USING (export_id, dataset)
    JOIN csv_header_check USING (export_id, dataset)
    JOIN declared_columns USING (dataset)
    WHERE header_ok AND NOT is_header
)
