SELECT placed_at AS order_date, month, product_id, product_name, product_variant_id, order_id, status, quantity
FROM sale_lines
