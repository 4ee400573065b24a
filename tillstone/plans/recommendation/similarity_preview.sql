SELECT dense_rank() OVER (ORDER BY product_id)::INT AS row_no,
       dense_rank() OVER (ORDER BY other_product_id)::INT AS column_no, product_id, other_product_id, similarity
FROM product_pairs
QUALIFY row_no <= 10 AND column_no <= 10
