WITH links(left_column, right_column) AS (
    VALUES ('order_items.order_id', 'shop_orders.id'), ('order_items.product_variant_id', 'product_variants.id'),
           ('product_variants.product_id', 'products.id'), ('products.category_id', 'categories.id'),
           ('shop_orders.customer_id', 'customers.id'), ('shop_orders.id', 'payments.order_id')
), cells(name, id) AS (
    SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items.product_variant_id', product_variant_id FROM order_items
    UNION ALL SELECT 'shop_orders.id', id FROM shop_orders
    UNION ALL SELECT 'shop_orders.customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'product_variants.id', id FROM product_variants
    UNION ALL SELECT 'product_variants.product_id', product_id FROM product_variants
    UNION ALL SELECT 'products.id', id FROM products
    UNION ALL SELECT 'products.category_id', category_id FROM products
    UNION ALL SELECT 'categories.id', id FROM categories
    UNION ALL SELECT 'customers.id', id FROM customers
    UNION ALL SELECT 'payments.order_id', order_id FROM payments
), repeated AS (
    SELECT name FROM cells WHERE id IS NOT NULL GROUP BY name, id HAVING count(*) > 1
), figures AS (
    SELECT *,
           (SELECT count(*) FROM cells WHERE name = left_column) AS left_rows,
           (SELECT count(*) FROM cells WHERE name = left_column AND id IS NULL) AS null_keys,
           (SELECT count(id) FROM cells l WHERE name = left_column
            AND NOT EXISTS (FROM cells r WHERE r.name = right_column AND r.id = l.id)) AS orphan_rows,
           (SELECT count(*) FROM repeated WHERE name = right_column) AS repeated_right_keys,
           (SELECT count(*) FROM (FROM cells WHERE name = left_column)
            JOIN (FROM cells WHERE name = right_column) USING (id)) AS joined_rows
    FROM links
)
SELECT *, repeated_right_keys = 0 AS many_to_one,
       repeated_right_keys = 0 AND left_column NOT IN (FROM repeated) AS one_to_one
FROM figures
