SELECT product_id, rank, other_product_id AS recommended_product_id, shared_buyers, similarity
FROM ranked_pairs
WHERE rank <= 5 AND shared_buyers > 0
