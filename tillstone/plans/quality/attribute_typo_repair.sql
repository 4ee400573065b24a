-- The built-in edit distance counts bytes, so single edits are spelled out on characters.
WITH spellings AS (
    SELECT attribute_id, cleaned AS w, count(DISTINCT product_variant_id) AS n
    FROM attribute_texts
    WHERE data_type IN ('text', 'boolean') AND cleaned IS NOT NULL
    GROUP BY ALL
)
SELECT attribute_id, a.w AS value, a.n AS variant_count, b.w AS corrected_value
FROM spellings a JOIN spellings b USING (attribute_id)
WHERE b.n >= 10 * a.n AND abs(length(a.w) - length(b.w)) <= 1
  AND list_bool_or([left(a.w, i) = left(b.w, i) AND (substr(a.w, i + 2) = substr(b.w, i + 2)
                                                     OR substr(a.w, i + 1) = substr(b.w, i + 2)
                                                     OR substr(a.w, i + 2) = substr(b.w, i + 1))
                    FOR i IN range(length(a.w) + 1)])
QUALIFY row_number() OVER (PARTITION BY attribute_id, a.w ORDER BY b.n DESC, b.w) = 1
