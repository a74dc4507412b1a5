-- uses: declared_columns
-- Every header and non-empty record with its unquoted cells; null cells mean broken quoting.
WITH numbered AS (
    SELECT *, record_id = min(record_id) OVER (PARTITION BY export_id, dataset) AS is_header
    FROM shop_csv_records
    WHERE dataset IN (SELECT dataset FROM declared_columns)
), trimmed AS (
    SELECT *, regexp_replace(if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text),
                             '\r$', '') AS text
    FROM numbered
)
SELECT record_id, export_id, dataset, is_header,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda cell:
               if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell))
       END AS cells
FROM trimmed
WHERE is_header OR text <> ''
