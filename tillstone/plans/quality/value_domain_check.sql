WITH cells(column_name, value) AS (
    SELECT 'shop_orders.status', status FROM shop_orders
    UNION ALL SELECT 'order_updates.status', status FROM order_updates
    UNION ALL SELECT 'products.is_active', is_active FROM products
    UNION ALL SELECT 'product_variants.is_active', is_active FROM product_variants
)
SELECT column_name, value, count(*) AS row_count,
       if(suffix(column_name, 'status'), value IN ('paid', 'confirmed', 'cancelled', 'draft'),
          value IN ('TRUE', 'FALSE')) IS TRUE AS is_allowed
FROM cells
GROUP BY column_name, value
