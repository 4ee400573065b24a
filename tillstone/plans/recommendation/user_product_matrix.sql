SELECT customer_id, product_id, 1::TINYINT AS purchased FROM bought
