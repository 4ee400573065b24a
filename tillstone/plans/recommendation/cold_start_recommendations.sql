WITH listed AS (
    SELECT id, category_id, buyers FROM products LEFT JOIN bought_products ON product_id = id
), cold AS (
    SELECT id, category_id,
           if(category_id IN (SELECT category_id FROM listed WHERE buyers > 0), 'category', 'overall') AS source
    FROM listed
    WHERE buyers IS NULL
)
SELECT c.id AS product_id, row_number() OVER (PARTITION BY c.id ORDER BY buyers DESC, l.id)::INT AS rank,
       l.id AS recommended_product_id, buyers AS buyer_count, source
FROM cold c JOIN listed l ON buyers > 0 AND (source = 'overall' OR l.category_id = c.category_id)
QUALIFY rank <= 5
