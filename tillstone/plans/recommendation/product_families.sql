WITH RECURSIVE listed AS (
    SELECT product_id AS a, other_product_id AS b FROM ranked_pairs WHERE rank <= 5 AND shared_buyers > 0
), mutual AS MATERIALIZED (
    SELECT a, b FROM listed INTERSECT SELECT b, a FROM listed
), reach(product_id, other) AS (
    SELECT product_id, product_id FROM bought_products
    UNION
    SELECT product_id, b FROM reach JOIN mutual ON a = other
)
SELECT product_id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
