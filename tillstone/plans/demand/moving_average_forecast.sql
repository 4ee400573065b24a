WITH predicted AS (
    SELECT product_id, month, avg(actual) OVER earlier AS forecast, actual::DOUBLE AS sold,
           array_to_string(list(strftime(month, '%Y-%m')) OVER earlier, ', ') AS months_used,
           array_to_string(list(trunc(actual)::BIGINT) OVER earlier, ', ') AS values_used
    FROM product_series
    WINDOW earlier AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY age >= 3
)
SELECT product_id, month, forecast, sold AS actual, sold - forecast AS error,
       abs(sold - forecast) AS absolute_error, months_used, values_used
FROM predicted
