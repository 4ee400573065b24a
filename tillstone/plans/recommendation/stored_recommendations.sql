WITH requests AS (
    SELECT name_key, ['unknown', 'found', 'ambiguous'][least(count(product_id), 2) + 1] AS outcome,
           min(product_id) AS target
    FROM keyed_products LEFT JOIN bought_products ON product_id = id
    WHERE name_key IS NOT NULL
    GROUP BY name_key
)
SELECT name_key, outcome, coalesce(rank, 0) AS rank, other_product_id AS product_id,
       nullif(other_name, '') AS product_name, similarity
FROM requests LEFT JOIN ranked_pairs r ON outcome = 'found' AND r.product_id = target AND rank <= 5
