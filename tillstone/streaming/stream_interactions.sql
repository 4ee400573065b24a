SELECT customer_id, product_id, product_name, 1 AS purchased FROM bought
