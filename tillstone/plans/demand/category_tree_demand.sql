WITH RECURSIVE below(root, id) AS (
    SELECT id, id FROM categories
    UNION
    SELECT root, c.id FROM below b JOIN categories c ON c.parent_category_id = b.id
)
SELECT root AS category_id, name AS category_name, count(DISTINCT b.id) AS subtree_size,
       coalesce(sum(quantity) FILTER (b.id = root), 0)::DECIMAL(28,3) AS own_quantity,
       coalesce(sum(quantity), 0)::DECIMAL(28,3) AS subtree_quantity
FROM below b JOIN categories c ON c.id = root LEFT JOIN sale_lines l ON l.category_id = b.id
GROUP BY root, name
