-- uses: readable_rows, delivered_cells
-- The cells of readable files after each file has been cleaned alone.
WITH kept AS (
    SELECT min(record_id) AS record_id
    FROM readable_rows
    WHERE dataset <> 'products'
       OR (cell['product_weight_g'] || cell['product_length_cm'] || cell['product_height_cm']
           || cell['product_width_cm']) IS NOT NULL
    GROUP BY export_id, dataset,
             CASE WHEN dataset IN ('geolocation', 'category_translation') THEN map_values(cell)
                  WHEN dataset = 'order_reviews' THEN [cell['review_id']]
                  ELSE [record_id::VARCHAR] END
)
SELECT record_id, export_id, dataset, column_name,
       CASE WHEN column_name = 'payment_installments' AND value = '0' THEN '1'
            WHEN column_name = 'payment_type' THEN coalesce(value, 'not_defined')
            WHEN column_name LIKE '%lenght'
                THEN coalesce(value, (median(try_cast(value AS DOUBLE)) OVER same_column)::VARCHAR)
            WHEN dataset = 'category_translation' AND column_name = 'product_category_name'
                THEN replace(lower(coalesce(value, 'unknown')), ' ', '_')
            ELSE value END AS cell
FROM delivered_cells SEMI JOIN kept USING (record_id)
WINDOW same_column AS (PARTITION BY export_id, dataset, column_name)
