WITH errors AS (
    SELECT category_id, month,
           abs(3 * actual - lag(actual, 1) OVER s - lag(actual, 2) OVER s - lag(actual, 3) OVER s) AS thirds,
           abs(actual - lag(actual, 12) OVER s) AS seasonal
    FROM category_series
    WHERE month <= ends
    WINDOW s AS (PARTITION BY category_id ORDER BY month)
    QUALIFY age >= 12
)
SELECT category_id, year(month)::INT AS sale_year, count(*)::INT AS months_scored,
       avg(thirds) / 3 AS moving_average_mae, avg(seasonal) AS seasonal_mae,
       if(3 * sum(seasonal) < sum(thirds), 'seasonal', 'moving_average') AS better_method
FROM errors
GROUP BY category_id, sale_year
