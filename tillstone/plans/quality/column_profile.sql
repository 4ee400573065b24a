WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), commonest AS (
    SELECT table_name, column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY table_name, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT table_name, column_name, count(cells.table_name) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length, top_value, top_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN commonest USING (table_name, column_name)
WHERE table_name IN ('shop_orders', 'order_items', 'payments')
GROUP BY ALL
