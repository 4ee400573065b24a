WITH errors AS (
    SELECT s.product_id, s.month, w, abs(s.actual * 12 - sum(e.actual) * (12 // w)) AS twelfths
    FROM product_series s
    CROSS JOIN (VALUES (1), (2), (3), (6), (12)) sizes(w)
    JOIN product_series e ON e.product_id = s.product_id AND e.age BETWEEN s.age - w AND s.age - 1
    WHERE s.age >= 12 AND s.month <= DATE '2026-03-01'
    GROUP BY s.product_id, s.month, w, s.actual
), scores AS (
    SELECT product_id, w, sum(twelfths) FILTER (year(month) < 2026) AS train_error,
           avg(twelfths) FILTER (year(month) < 2026) / 12 AS train_mae,
           avg(twelfths) FILTER (year(month) = 2026) / 12 AS test_mae
    FROM errors
    GROUP BY product_id, w
)
SELECT product_id, w AS best_window, train_mae, test_mae,
       max(test_mae) FILTER (w = 3) OVER (PARTITION BY product_id) AS baseline_test_mae
FROM scores
WHERE train_error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY train_error, w) = 1
