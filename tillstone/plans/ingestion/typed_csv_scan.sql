WITH cells AS (
    SELECT table_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM conforming_records
), present AS (
    SELECT *, CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null')
                   THEN trim(field, ' ') END AS filled
    FROM cells
)
SELECT table_name, column_name,
       CASE WHEN bool_and(regexp_full_match(filled, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(filled, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(filled) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(field) AS row_count, count(field) - count(filled) AS null_count
FROM (SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM expected_layouts)
LEFT JOIN present USING (table_name, place)
WHERE table_name IN ('orders', 'order_items', 'product_variants', 'products')
GROUP BY table_name, column_name
