WITH RECURSIVE held(id, clue) AS (
    SELECT id, regexp_replace(tax_id, '\D', '', 'g') FROM customers WHERE regexp_matches(tax_id, '[1-9]')
    UNION ALL
    SELECT id, lower(trim(email, ' ')) FROM customers WHERE contains(email, '@')
), reach(id, other) AS (
    SELECT id, id FROM customers
    UNION
    SELECT r.id, b.id FROM reach r JOIN held a ON a.id = r.other JOIN held b USING (clue)
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
