SELECT product_id, month, actual FROM product_series
