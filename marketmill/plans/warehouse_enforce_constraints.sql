-- uses: dim_date, judged_facts
WITH judged (table_name, outcome, copies, total_price) AS (
    SELECT 'fact_order_items', outcome, copies, total_price FROM judged_facts
    UNION ALL SELECT 'dim_date', 'loaded', 1, NULL FROM dim_date
    UNION ALL SELECT 'dim_customers', outcome, copies, NULL FROM judged_customers
    UNION ALL SELECT 'dim_products', outcome, copies, NULL FROM judged_products
    UNION ALL SELECT 'dim_sellers', outcome, copies, NULL FROM judged_sellers
)
SELECT table_name, if(number = 0, outcome, 'copy') AS outcome, count(*) AS row_count,
       sum(total_price) AS total_sales
FROM (SELECT *, unnest(range(copies)) AS number FROM judged)
GROUP BY 1, 2
