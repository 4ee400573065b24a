SELECT coalesce(m, 'ALL') AS month, coalesce(ch, 'ALL') AS channel, coalesce(cat, 'ALL') AS category,
       sum(quantity)::DECIMAL(28,3) AS quantity, coalesce(sum(line_total), 0)::DECIMAL(28,2) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, strftime(month, '%Y-%m') AS m, coalesce(channel, 'UNKNOWN') AS ch,
             coalesce(category_id::VARCHAR, 'UNKNOWN') AS cat
      FROM sale_lines)
GROUP BY CUBE (m, ch, cat)
HAVING count(*) > 0
