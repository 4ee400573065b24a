SELECT product_id, month, count(*) AS line_count, sum(quantity)::DECIMAL(28,3) AS actual
FROM (SELECT DISTINCT * FROM sale_lines)
GROUP BY product_id, month
