SELECT product_id, other_product_id, shared_buyers, similarity
FROM product_pairs
WHERE product_id < other_product_id AND shared_buyers >= 2
  AND 100 * shared_buyers * shared_buyers >= 9 * buyers * other_buyers
