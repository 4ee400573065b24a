WITH weights AS (
    SELECT customer_id, product_id, (sum(quantity) * 1000)::HUGEINT AS w
    FROM valid_lines
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), dots AS (
    SELECT a.product_id AS p, b.product_id AS q, sum(a.w * b.w) AS dot
    FROM weights a JOIN weights b USING (customer_id)
    GROUP BY ALL
)
SELECT d.p AS product_id, d.q AS other_product_id, d.dot / sqrt(a.dot) / sqrt(b.dot) AS similarity
FROM dots d JOIN dots a ON a.p = d.p AND a.q = d.p JOIN dots b ON b.p = d.q AND b.q = d.q
WHERE d.p < d.q AND d.dot <> 0
