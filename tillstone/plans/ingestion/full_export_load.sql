WITH exported AS (
    SELECT 'orders' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_orders)
    UNION ALL
    SELECT 'order_items' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM order_items)
    UNION ALL
    SELECT 'order_updates' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM order_updates)
    UNION ALL
    SELECT 'payments' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM payments)
    UNION ALL
    SELECT 'customers' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM customers)
    UNION ALL
    SELECT 'products' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM products)
    UNION ALL
    SELECT 'product_variants' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM product_variants)
    UNION ALL
    SELECT 'categories' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM categories)
    UNION ALL
    SELECT 'attribute_defs' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM attribute_defs)
    UNION ALL
    SELECT 'variant_attribute_values' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM variant_attribute_values)
    UNION ALL
    SELECT 'stock_levels' AS table_name, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM stock_levels)
), export_headers AS (
    SELECT replace(table_name, 'shop_', '') AS table_name, list(column_name ORDER BY ordinal_position) AS header
    FROM information_schema.columns c
    WHERE c.table_name IN ('shop_orders', 'order_items', 'order_updates', 'payments', 'customers', 'products',
                           'product_variants', 'categories', 'attribute_defs', 'variant_attribute_values',
                           'stock_levels')
    GROUP BY ALL
), layouts AS (
    SELECT table_name, coalesce(names, header) AS names FROM derived_layouts FULL JOIN export_headers USING (table_name)
), judged AS (
    SELECT table_name, folder, file_id,
           coalesce(header = names AND NOT broken AND (record_count = 0 OR widths = [len(names)]), false) AS loads
    FROM csv_summaries LEFT JOIN layouts USING (table_name)
    UNION ALL
    SELECT table_name, '/export', NULL, header = names FROM export_headers JOIN layouts USING (table_name)
), volumes AS (
    SELECT table_name, count(*) AS row_count, sum(len([f FOR f IN fields IF f = ''])) AS empty_fields,
           sum(length(array_to_string(fields, ''))) AS char_count
    FROM (SELECT table_name, fields FROM judged JOIN csv_records USING (file_id) WHERE loads AND record_no > 0
          UNION ALL
          SELECT table_name, fields FROM judged JOIN exported USING (table_name) WHERE loads AND file_id IS NULL)
    GROUP BY table_name
)
SELECT table_name, count(DISTINCT folder) FILTER (loads) AS deliveries_loaded,
       count(*) FILTER (NOT loads) AS files_rejected, coalesce(max(row_count), 0) AS row_count,
       coalesce(max(empty_fields), 0)::BIGINT AS empty_fields, coalesce(max(char_count), 0)::BIGINT AS char_count
FROM judged LEFT JOIN volumes USING (table_name)
GROUP BY table_name
