WITH scores AS (
    SELECT customer_id, other_product_id AS product_id, sum(similarity) AS score
    FROM bought JOIN ranked_pairs USING (product_id)
    WHERE rank <= 20 AND shared_buyers > 0
    GROUP BY customer_id, other_product_id
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 5
