-- uses: product_revenue, measured_products
SELECT product_category_name,
       (row_number() OVER (category ORDER BY cents DESC, product_id))::INT AS place,
       product_id, item_count, cents / 100 AS revenue,
       cents / sum(cents) OVER category AS category_share
FROM product_revenue JOIN measured_products USING (product_id)
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY place <= 10
