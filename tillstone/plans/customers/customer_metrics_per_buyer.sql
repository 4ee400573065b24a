WITH RECURSIVE held(id, clue) AS (
    SELECT id, regexp_replace(tax_id, '\D', '', 'g') FROM customers WHERE regexp_matches(tax_id, '[1-9]')
    UNION ALL
    SELECT id, lower(trim(email, ' ')) FROM customers WHERE contains(email, '@')
), reach(id, other) AS (
    SELECT id, id FROM customers
    UNION
    SELECT r.id, b.id FROM reach r JOIN held a ON a.id = r.other JOIN held b USING (clue)
), buyers_orders AS (
    SELECT o.id AS order_id, total, coalesce(first_id, customer_id) AS group_id, coalesce(members, 1) AS group_size
    FROM typed_orders o
    LEFT JOIN (SELECT id, min(other) AS first_id, count(*) AS members FROM reach GROUP BY id) g ON g.id = customer_id
    WHERE customer_id IS NOT NULL
)
SELECT group_id, group_size, count(*) AS order_count,
       (sign(sum(total)) * (((abs(sum(total)) * 200)::HUGEINT + count(total)) // (2 * count(total)))
        * 0.01)::DECIMAL(18,2) AS avg_ticket,
       category_count
FROM buyers_orders
JOIN (SELECT group_id, count(DISTINCT category_id) AS category_count
      FROM buyers_orders JOIN joined_lines USING (order_id) GROUP BY ALL) USING (group_id)
GROUP BY ALL
