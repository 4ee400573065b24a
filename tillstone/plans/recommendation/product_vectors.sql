SELECT product_id, product_name, count(*) AS buyer_count, sqrt(count(*)) AS norm,
       list(customer_id ORDER BY customer_id) AS customer_ids
FROM bought
GROUP BY product_id, product_name
