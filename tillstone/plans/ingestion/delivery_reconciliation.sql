WITH kept AS (
    SELECT 'orders' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM shop_orders)
    UNION
    SELECT 'order_items' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM order_items)
    UNION
    SELECT 'payments' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM payments)
    UNION
    SELECT 'customers' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM customers)
    UNION
    SELECT 'products' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM products)
    UNION
    SELECT 'product_variants' AS table_name, id AS record_id, [*COLUMNS(*)] AS held
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM product_variants)
), compared AS (
    SELECT table_name, record_id, held, names, count(*) AS copies, count(DISTINCT fields) AS versions,
           max(folder) AS last_folder,
           flatten(list([i FOR i IN range(1, len(names) + 1) IF fields[i] <> held[i]])) AS places
    FROM (SELECT *, fields[1] AS record_id FROM conforming_records)
    JOIN expected_layouts USING (table_name)
    LEFT JOIN kept USING (table_name, record_id)
    GROUP BY table_name, record_id, held, names
)
SELECT table_name, record_id, copies, versions, last_folder,
       CASE WHEN held IS NULL THEN 'absent' WHEN places = [] THEN 'equal' ELSE 'differs' END AS state,
       nullif(array_to_string([names[i] FOR i IN list_sort(list_distinct(places))], ','), '') AS differing_columns
FROM compared
