-- Every city spelling with its title case, worked out letter by letter.
SELECT city AS raw_city,
       coalesce(array_to_string(list_transform(range(1, length(city) + 1), lambda i:
           CASE WHEN i > 1 AND regexp_matches(city[i - 1], '\p{L}') THEN lower(city[i])
                ELSE upper(city[i]) END), ''), city) AS city
FROM (SELECT customer_city AS city FROM shop_customers
      UNION SELECT seller_city FROM shop_sellers
      UNION SELECT geolocation_city FROM shop_geolocation)
