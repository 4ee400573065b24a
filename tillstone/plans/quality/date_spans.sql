WITH cells(table_name, column_name, cell) AS (
    SELECT 'shop_orders', unnest(['placed_at', 'created_at', 'updated_at']),
           unnest([placed_at, created_at, updated_at])
    FROM shop_orders
    UNION ALL
    SELECT 'payments', unnest(['paid_at', 'created_at', 'updated_at']), unnest([paid_at, created_at, updated_at])
    FROM payments
    UNION ALL
    SELECT 'customers', unnest(['created_at', 'updated_at']), unnest([created_at, updated_at]) FROM customers
)
SELECT table_name, column_name, min(moment) AS min_time, max(moment) AS max_time,
       count(DISTINCT moment::DATE) AS days_present, count(found) - count(cell) AS null_count,
       count(cell) - count(moment) AS unparsable_count
FROM information_schema.columns
LEFT JOIN (SELECT *, as_time(cell) AS moment, true AS found FROM cells) USING (table_name, column_name)
WHERE table_name IN ('shop_orders', 'payments', 'customers') AND suffix(column_name, '_at')
GROUP BY table_name, column_name
