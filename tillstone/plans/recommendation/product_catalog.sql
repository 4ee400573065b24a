SELECT product_id, product_name FROM bought_products
