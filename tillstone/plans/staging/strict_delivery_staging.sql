WITH complete AS (
    SELECT folder
    FROM csv_texts t LEFT JOIN (SELECT file_id, true AS conforms FROM conforming_files) USING (file_id)
    WHERE table_name IN ('orders', 'order_items')
    GROUP BY folder
    HAVING count(*) = 2 AND count(conforms) = 2 AND count(DISTINCT table_name) = 2
), numbered AS (
    SELECT folder, table_name, fields, row_number() OVER (PARTITION BY file_id ORDER BY r.record_no) AS n
    FROM conforming_files JOIN complete USING (folder) JOIN csv_records r USING (file_id)
    WHERE r.record_no > 0
), cells AS (
    SELECT folder, n, column_name, fields[place] AS cell, [(table_name <> 'orders')::INT, n, place] AS turn,
           CASE column_name WHEN 'total' THEN as_money(cell) IS NULL WHEN 'placed_at' THEN as_time(cell) IS NULL
                ELSE as_number(cell) IS NULL END AS fails
    FROM numbered
    JOIN (VALUES ('orders', 'total', 10), ('orders', 'placed_at', 11), ('order_items', 'quantity', 4))
         v(table_name, column_name, place) USING (table_name)
), failed AS (
    SELECT folder, count(*) OVER (PARTITION BY folder) AS bad_values, column_name, n AS record_no, cell AS raw_value
    FROM cells
    WHERE fails
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY turn) = 1
)
SELECT folder,
       CASE WHEN folder NOT IN (FROM complete) THEN 'bad_file' WHEN bad_values > 0 THEN 'bad_value' ELSE 'staged' END
       AS outcome,
       bad_values, column_name, record_no, raw_value,
       coalesce(order_count, 0) AS order_count, coalesce(line_count, 0) AS line_count,
       coalesce(total_sum, 0)::DECIMAL(28,2) AS total_sum, coalesce(quantity_sum, 0)::DECIMAL(28,3) AS quantity_sum
FROM (SELECT DISTINCT folder FROM landing_files)
LEFT JOIN failed USING (folder)
LEFT JOIN (
    SELECT folder, count(*) FILTER (column_name = 'total') AS order_count,
           count(*) FILTER (column_name = 'quantity') AS line_count,
           sum(as_money(cell)) FILTER (column_name = 'total') AS total_sum,
           sum(as_number(cell)) FILTER (column_name = 'quantity') AS quantity_sum
    FROM cells ANTI JOIN failed USING (folder)
    GROUP BY folder
) USING (folder)
