SELECT product_id, other_product_id, shared_buyers, similarity
FROM product_pairs
WHERE product_id <= other_product_id AND shared_buyers > 0
