WITH header_names AS (
    SELECT folder, file_name, generate_subscripts(header, 1)::INT - 1 AS position, unnest(header) AS column_name
    FROM csv_summaries
)
SELECT *, CASE WHEN regexp_full_match(column_name, '[\t-\r\x85\pZ]*') THEN 'blank_name'
               WHEN count(*) OVER (PARTITION BY folder, file_name, column_name) > 1 THEN 'duplicate_name'
               WHEN count(*) OVER (PARTITION BY folder, file_name, lower(column_name)) > 1 THEN 'case_duplicate'
          END AS problem
FROM header_names
QUALIFY problem IS NOT NULL
UNION ALL
SELECT folder, file_name, -1, NULL,
       CASE WHEN body = '' THEN 'empty_file'
            WHEN regexp_matches(body, '^\r?\n') THEN 'empty_header'
            ELSE 'broken_header' END
FROM csv_summaries
WHERE header IS NULL
