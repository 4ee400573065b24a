WITH RECURSIVE walk(product_id, alpha, age, month, forecast, actual, level) AS (
    SELECT product_id, unnest(range(1, 10)) / 10, age, month, actual::DOUBLE, actual::DOUBLE, actual::DOUBLE
    FROM product_series
    WHERE age = 0 AND starts <= DATE '2025-10-01'
    UNION ALL
    SELECT s.product_id, alpha, s.age, s.month, level, s.actual, alpha * s.actual + (1 - alpha) * level
    FROM walk w JOIN product_series s ON s.product_id = w.product_id AND s.age = w.age + 1
), fits AS (
    SELECT product_id, alpha, sum((actual - forecast) ** 2) AS squares
    FROM walk
    WHERE year(month) < 2026
    GROUP BY ALL
), chosen AS (
    SELECT product_id, min(alpha) AS alpha
    FROM (SELECT *, min(squares) OVER (PARTITION BY product_id) AS best FROM fits)
    WHERE squares <= best + 1e-9 * (1 + best)
    GROUP BY product_id
)
SELECT product_id, month, alpha, forecast, actual
FROM walk JOIN chosen USING (product_id, alpha)
WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01'
