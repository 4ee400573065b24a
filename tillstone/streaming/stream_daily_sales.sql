SELECT placed_at::DATE AS sale_date, coalesce(channel, 'UNKNOWN') AS channel, count(*) AS order_count,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS sales
FROM typed_orders
WHERE placed_at IS NOT NULL
GROUP BY ALL
