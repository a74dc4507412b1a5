-- uses: fact_order_items, judged_customers, judged_products, judged_sellers
-- The distinct rows of fact_order_items, with their number of copies and their outcome.
SELECT *, coalesce(fault, CASE
    WHEN count(*) OVER (PARTITION BY fault, order_id, order_item_id) > 1 THEN 'repeated_key'
    WHEN product_id NOT IN (SELECT product_id FROM judged_products p WHERE p.outcome = 'loaded')
      OR seller_id NOT IN (SELECT seller_id FROM judged_sellers s WHERE s.outcome = 'loaded')
      OR customer_id NOT IN (SELECT customer_id FROM judged_customers c WHERE c.outcome = 'loaded')
    THEN 'orphan'
    ELSE 'loaded' END) AS outcome
FROM (
    SELECT *, CASE WHEN order_id IS NULL OR order_item_id IS NULL
                     OR product_id IS NULL OR seller_id IS NULL
                     OR customer_id IS NULL OR purchase_date_id IS NULL
                     OR price IS NULL OR freight_value IS NULL THEN 'not_null'
                   WHEN length(order_id) > 50
                     OR length(product_id) > 50
                     OR length(seller_id) > 50
                     OR length(customer_id) > 50 THEN 'max_length' END AS fault
    FROM (SELECT *, count(*) AS copies FROM fact_order_items GROUP BY ALL)
)
