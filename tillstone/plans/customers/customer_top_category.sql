SELECT customer_id, category_id, name AS category_name, sum(quantity)::DECIMAL(28,3) AS category_quantity,
       (sum(sum(quantity)) OVER (PARTITION BY customer_id))::DECIMAL(28,3) AS total_quantity
FROM joined_lines JOIN categories ON id = category_id
WHERE quantity IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id, category_id, name
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category_id) = 1
