SELECT folder, file_name, table_name,
       row_number() OVER (PARTITION BY folder ORDER BY file_name)::INT AS load_order, size_bytes
FROM csv_texts
