SELECT folder, fields[1] AS id, fields[2] AS name, fields[3] AS description, fields[4] AS brand_id,
       fields[5] AS category_id, fields[6] AS ncm_code, fields[7] AS unit_of_measure, fields[8] AS is_active,
       fields[9] AS created_at, fields[10] AS updated_at
FROM conforming_records
WHERE table_name = 'products'
