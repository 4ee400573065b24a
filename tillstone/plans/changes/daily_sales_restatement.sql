SELECT as_time(placed_at)::DATE AS sale_date,
       coalesce(sum(as_money(total)) FILTER (NOT is_current), 0)::DECIMAL(28,2) AS sales_before,
       coalesce(sum(as_money(total)) FILTER (is_current), 0)::DECIMAL(28,2) AS sales_after,
       (sales_after - sales_before)::DECIMAL(28,2) AS difference
FROM (SELECT *, false AS is_current FROM shop_orders
      UNION ALL BY NAME SELECT *, true AS is_current FROM current_orders)
WHERE lower(channel) = 'pos' AND sale_date IS NOT NULL
GROUP BY sale_date
HAVING difference <> 0
