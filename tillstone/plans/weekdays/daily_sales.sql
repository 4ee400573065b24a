SELECT sale_date, order_count, sales FROM store_days WHERE order_count > 0
