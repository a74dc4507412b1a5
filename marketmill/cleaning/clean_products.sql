-- uses: measured_products, product_length_medians
SELECT *,
       count(product_id) OVER (PARTITION BY product_id) = 1
           AND least(product_name_length, product_description_length, product_photos_qty,
                     product_weight_g, product_length_cm, product_height_cm,
                     product_width_cm) >= 0 AS row_valid
FROM (
    SELECT product_id, product_category_name,
           coalesce(product_name_lenght,
                    (SELECT median_product_name_length FROM product_length_medians))
               AS product_name_length,
           coalesce(product_description_lenght,
                    (SELECT median_product_description_length FROM product_length_medians))
               AS product_description_length,
           coalesce(product_photos_qty, 1) AS product_photos_qty,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM measured_products
)
