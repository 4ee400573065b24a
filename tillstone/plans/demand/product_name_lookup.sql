SELECT name_key, count(*) AS product_count, string_agg(id::VARCHAR, ',' ORDER BY id) AS product_ids,
       sum((SELECT count(*) FROM product_variants v WHERE v.product_id = p.id))::BIGINT AS variant_count,
       CASE WHEN count(*) = 1 THEN min(id) END AS resolved_product_id
FROM keyed_products p
WHERE name_key IS NOT NULL
GROUP BY name_key
