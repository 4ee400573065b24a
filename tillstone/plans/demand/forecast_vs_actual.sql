SELECT product_id, month, unnest(['forecast', 'actual']) AS series, unnest([forecast, actual]) AS units
FROM test_forecasts
