SELECT product_id, count(*)::INT AS months_scored, avg(abs(actual - forecast)) AS mae,
       sum(forecast) AS total_forecast, sum(actual) AS total_actual
FROM test_forecasts
GROUP BY product_id
