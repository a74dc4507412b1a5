-- uses: delivered_items
SELECT product_category_name, purchase_date, count(*) FILTER (age = 0) AS item_count,
       avg(delivery_time_days) FILTER (age < 3) AS avg_3_days,
       avg(delivery_time_days) FILTER (age < 7) AS avg_7_days,
       avg(delivery_time_days) AS avg_14_days
FROM (SELECT *, purchased::DATE + age::INT AS purchase_date
      FROM (SELECT *, unnest(range(14)) AS age FROM delivered_items))
GROUP BY product_category_name, purchase_date
HAVING item_count > 0
