SELECT coalesce(o.table_name, 'TOTAL') AS table_name, sum(rows_loaded)::BIGINT AS rows_loaded
FROM load_outcomes o
GROUP BY ROLLUP (o.table_name)
