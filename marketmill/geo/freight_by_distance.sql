-- uses: raw_order_items, zip_positions
SELECT (floor(2 * 6371 * asin(least(list_distance(origin.position, target.position) / 2, 1)) / 100)
        * 100)::INT AS from_km,
       count(*) AS item_count, avg(freight_value) AS avg_freight,
       sum(freight_value) / nullif(sum(price), 0) AS freight_ratio
FROM raw_order_items
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN shop_sellers USING (seller_id)
JOIN zip_positions origin ON origin.zip = seller_zip_code_prefix
JOIN zip_positions target ON target.zip = customer_zip_code_prefix
WHERE price IS NOT NULL AND freight_value IS NOT NULL
GROUP BY ALL
