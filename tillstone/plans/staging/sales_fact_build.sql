SELECT DISTINCT i.id AS line_id, order_id, product_variant_id, product_id, category_id, customer_id, status,
       placed_at::DATE AS sale_date, as_number(i.quantity) AS quantity, as_money(i.line_total) AS line_total,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN v.id IS NULL THEN 'no_variant'
            WHEN p.id IS NULL THEN 'no_product' WHEN placed_at IS NULL THEN 'bad_placed_at'
            WHEN as_number(i.quantity) IS NULL THEN 'bad_quantity' END AS reject_reason
FROM order_items i
LEFT JOIN typed_orders o ON o.id = order_id
LEFT JOIN product_variants v ON v.id = product_variant_id
LEFT JOIN products p ON p.id = product_id
