-- uses: timed_orders
WITH visits AS (
    SELECT customer_unique_id, date_trunc('month', purchased)::DATE AS month,
           date_trunc('month', min(purchased) OVER (PARTITION BY customer_unique_id))::DATE
               AS cohort_month
    FROM timed_orders JOIN shop_customers USING (customer_id)
    WHERE purchased IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_shoppers, cohort_size,
       active_shoppers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
