SELECT *,
       product_category_name_english IS NOT NULL
           AND count(*) OVER (PARTITION BY product_category_name) = 1 AS row_valid
FROM (
    SELECT replace(lower(coalesce(product_category_name, 'unknown')), ' ', '_')
               AS product_category_name,
           replace(lower(product_category_name_english), ' ', '_') AS product_category_name_english
    FROM (SELECT DISTINCT * FROM shop_category_translation)
)
