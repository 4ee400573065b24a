WITH needs(file_name, needed) AS (
    VALUES ('orders.csv', ['id', 'customer_id', 'status', 'placed_at']),
           ('order_items.csv', ['order_id', 'product_variant_id', 'quantity']),
           ('product_variants.csv', ['id', 'product_id']),
           ('products.csv', ['id', 'name'])
), found AS (
    SELECT *, list_sort([n FOR n IN needed IF header IS NULL OR NOT list_contains(header, n)]) AS absent
    FROM (SELECT DISTINCT folder, needs.* FROM landing_files, needs)
    LEFT JOIN csv_summaries USING (folder, file_name)
)
SELECT folder, file_name,
       CASE WHEN file_id IS NULL THEN 'missing_file' WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN record_count = 0 THEN 'no_records' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns
FROM found
