-- uses: raw_order_items
SELECT product_id, count(*) AS item_count,
       sum((price::VARCHAR::DECIMAL(28, 2) * 100)::BIGINT) AS cents
FROM raw_order_items
WHERE product_id IS NOT NULL AND price >= 0.01
GROUP BY product_id
