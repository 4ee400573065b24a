SELECT status, count(*) AS order_count, row_number() OVER (ORDER BY count(*) DESC, status)::INT AS rank
FROM shop_orders
WHERE status IS NOT NULL
GROUP BY status
