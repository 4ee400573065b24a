SELECT sum(forecast) AS total_forecast, round_even(round(sum(forecast), 9), 0)::BIGINT AS forecast_units,
       avg(abs(actual - forecast)) AS mae, product_id AS top_product_id, product_name AS top_product_name,
       similarity AS top_similarity, (SELECT count(*) FROM bought_products) AS products_scored
FROM featured_forecasts, featured_ranking
WHERE rank = 1
GROUP BY product_id, product_name, similarity
