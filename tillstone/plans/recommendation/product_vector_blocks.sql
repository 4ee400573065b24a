SELECT product_id, customer_id >> 16 AS block_no, list(customer_id ORDER BY customer_id) AS customer_ids
FROM bought
GROUP BY product_id, block_no
