WITH sizes(table_name, row_count, different) AS (
    SELECT 'shop_orders', count(*), count(DISTINCT t) FROM shop_orders t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT t) FROM order_items t
    UNION ALL SELECT 'product_variants', count(*), count(DISTINCT t) FROM product_variants t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM products t
)
SELECT table_name, row_count, count(*)::INT AS column_count, row_count - different AS repeated_rows
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL
