SELECT category_id, name AS category_name, sum(quantity)::DECIMAL(28,3) AS total_quantity
FROM joined_lines JOIN categories ON id = category_id
WHERE quantity IS NOT NULL AND customer_id IN (SELECT customer_id FROM best_customers)
GROUP BY ALL
ORDER BY total_quantity DESC, category_id
LIMIT 1
