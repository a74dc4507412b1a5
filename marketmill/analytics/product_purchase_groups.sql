-- uses: order_contents, products_bought_together
WITH RECURSIVE links AS (
    SELECT product_a AS source, product_b AS target FROM products_bought_together
    UNION ALL SELECT product_b, product_a FROM products_bought_together
), reachable (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM order_contents
    UNION
    SELECT target, origin FROM reachable JOIN links ON source = product_id WHERE origin < target
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY product_id
