WITH readings AS (
    SELECT *, CASE WHEN data_type = 'number' THEN as_number(cleaned) END AS n,
           CASE WHEN data_type = 'boolean' AND cleaned IN ('true', 'false') THEN cleaned = 'true' END AS b,
           CASE WHEN data_type IN ('number', 'boolean') THEN NULL ELSE cleaned END AS t
    FROM attribute_texts
)
SELECT product_variant_id, attribute_id, name AS attribute_name,
       CASE count(DISTINCT n) + count(DISTINCT b) + count(DISTINCT t)
            WHEN 1 THEN 'ok' WHEN 0 THEN if(count(cleaned) = 0, 'missing', 'invalid') ELSE 'conflict' END AS state,
       CASE WHEN state = 'ok' THEN min(n) END AS number_value,
       CASE WHEN state = 'ok' THEN min(b) END AS boolean_value,
       CASE WHEN state = 'ok' THEN min(t) END AS text_value
FROM readings
GROUP BY product_variant_id, attribute_id, name
