SELECT product_id, month, actual, datediff('month', month, ends)::INT AS months_back
FROM product_series
WHERE months_back < 12
