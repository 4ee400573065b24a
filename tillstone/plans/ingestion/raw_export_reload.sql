WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM customers) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM order_items) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM payments) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM products) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders', *
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_orders) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cell) AS row_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count, coalesce(sum(length(cell)), 0)::BIGINT AS char_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('customers', 'order_items', 'payments', 'products', 'shop_orders')
GROUP BY table_name, column_name
