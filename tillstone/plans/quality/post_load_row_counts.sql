WITH counts(table_name, row_count) AS (
    SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'payments', count(*) FROM payments
)
FROM counts UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT FROM counts
