-- uses: delivered_items
SELECT * EXCLUDE (purchased),
       round_even(avg(delivery_time_days) OVER (by_speed ROWS 2 PRECEDING) * 100, 0) / 100
           AS rolling_avg_3d,
       round_even(avg(delivery_time_days) OVER (by_speed ROWS 6 PRECEDING) * 100, 0) / 100
           AS rolling_avg_7d,
       round_even(avg(delivery_time_days) OVER (by_speed ROWS 13 PRECEDING) * 100, 0) / 100
           AS rolling_avg_14d,
       round_even(avg(delivery_time_days) OVER (PARTITION BY product_category_name) * 100, 0) / 100
           AS category_mean
FROM delivered_items
WINDOW by_speed AS (PARTITION BY product_category_name
                    ORDER BY delivery_time_days, order_id, product_id)
