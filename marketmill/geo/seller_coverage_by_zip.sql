-- uses: zip_positions
SELECT customer_zip_code_prefix, customer_count,
       coalesce(len(list_filter(distances, lambda km: km <= 100)), 0) AS sellers_nearby,
       list_min(distances) AS nearest_km
FROM (
    SELECT *, list_transform(
        (SELECT list(position) FROM shop_sellers JOIN zip_positions ON zip = seller_zip_code_prefix),
        lambda seller: 2 * 6371 * asin(least(list_distance(seller, position) / 2, 1))) AS distances
    FROM (SELECT customer_zip_code_prefix, count(*) AS customer_count FROM shop_customers GROUP BY ALL)
    JOIN zip_positions ON zip = customer_zip_code_prefix
)
