SELECT customer_id, p.id AS product_id, if(bool_or(is_current), 'added', 'removed') AS change
FROM (SELECT *, false AS is_current FROM shop_orders
      UNION ALL BY NAME SELECT *, true AS is_current FROM current_orders) o
JOIN order_items ON order_id = o.id
JOIN product_variants v ON v.id = product_variant_id
JOIN products p ON p.id = v.product_id
WHERE status IN ('paid', 'confirmed') AND customer_id IS NOT NULL
GROUP BY customer_id, p.id
HAVING count(DISTINCT is_current) = 1
