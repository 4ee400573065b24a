SELECT product_id, month, actual, if(year(month) < 2026, 'train', 'test') AS split,
       starts <= DATE '2026-01-01' AND ends >= DATE '2026-03-01' AS covers_test
FROM product_series
WHERE month <= DATE '2026-03-01'
