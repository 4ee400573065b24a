SELECT status, count(*) AS order_count, coalesce(sum(as_money(total)), 0)::DECIMAL(28,2) AS total_value
FROM current_orders
WHERE status IS NOT NULL
GROUP BY status
