-- uses: timed_orders
WITH orders AS (
    SELECT purchased::DATE AS placed, delivered::DATE AS arrived, estimated::DATE AS due
    FROM timed_orders
    WHERE purchased IS NOT NULL AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
      AND (delivered < purchased) IS NOT TRUE
), calendar AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM orders
)
SELECT calendar_date, count(*) FILTER (placed = calendar_date) AS placed_count,
       count(*) FILTER (arrived = calendar_date) AS delivered_count,
       count(*) FILTER (arrived IS NULL OR arrived > calendar_date) AS open_count,
       count(*) FILTER ((arrived IS NULL OR arrived > calendar_date) AND due < calendar_date)
           AS overdue_count
FROM calendar JOIN orders ON placed <= calendar_date
GROUP BY calendar_date
