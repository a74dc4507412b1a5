-- uses: measured_products
SELECT median(product_name_lenght) AS median_product_name_length,
       median(product_description_lenght) AS median_product_description_length
FROM measured_products
