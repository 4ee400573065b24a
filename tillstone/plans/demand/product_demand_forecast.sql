SELECT month, forecast, actual, actual - forecast AS error, abs(actual - forecast) AS absolute_error,
       months_used, values_used, avg(abs(actual - forecast)) OVER () AS mae
FROM featured_forecasts
