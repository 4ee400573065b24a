SELECT customer_id, product_id, nullif(product_name, '') AS product_name, 1 AS purchased FROM bought
