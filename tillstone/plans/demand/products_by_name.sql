SELECT id AS product_id, name, is_active FROM keyed_products WHERE name_key = 'lampião de proa 318'
