-- uses: timed_orders
SELECT date_trunc('month', purchased)::DATE AS month_start, step, count(*) AS order_count,
       count(ended) AS reached_count, count(*) FILTER (ended < started) AS reversed_count,
       median(date_diff('second', started, ended) / 3600) FILTER (ended >= started) AS median_hours
FROM (
    SELECT purchased, unnest(['approval', 'handover', 'delivery']) AS step,
           unnest([purchased, approved, handed_over]) AS started,
           unnest([approved, handed_over, delivered]) AS ended
    FROM timed_orders
    WHERE purchased IS NOT NULL
)
GROUP BY ALL
