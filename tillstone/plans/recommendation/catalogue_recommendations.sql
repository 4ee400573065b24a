SELECT product_id, rank, other_product_id AS recommended_product_id, other_name AS recommended_name, similarity
FROM ranked_pairs
WHERE rank <= 5
