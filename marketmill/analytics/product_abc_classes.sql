-- uses: product_revenue
SELECT product_id, cents / 100 AS revenue, place, through / total AS cumulative_share,
       CASE WHEN (through - cents) * 100 < total * 80 THEN 'A'
            WHEN (through - cents) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(cents) OVER ranking AS through,
           sum(cents) OVER () AS total
    FROM product_revenue
    WINDOW ranking AS (ORDER BY cents DESC, product_id)
)
