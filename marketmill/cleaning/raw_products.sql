SELECT * REPLACE (
    if(isnan(product_name_lenght), NULL, product_name_lenght) AS product_name_lenght,
    if(isnan(product_description_lenght), NULL, product_description_lenght)
        AS product_description_lenght)
FROM shop_products
