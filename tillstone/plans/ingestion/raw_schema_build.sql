SELECT table_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name,
       'string' AS data_type, source_folder
FROM derived_layouts
