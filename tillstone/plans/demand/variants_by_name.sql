SELECT id AS product_variant_id, product_id, sku, is_active
FROM product_variants
WHERE product_id IN (SELECT id FROM keyed_products WHERE name_key = 'lampião de proa 318')
