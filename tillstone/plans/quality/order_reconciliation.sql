WITH checks(order_id, check_name, expected, found) AS (
    SELECT id, 'lines', subtotal,
           (SELECT coalesce(sum(as_money(line_total)), 0) FROM (SELECT DISTINCT * FROM order_items)
            WHERE order_id = o.id)
    FROM typed_orders o
    UNION ALL
    SELECT id, 'total', total, subtotal - coalesce(discount_amount, 0) FROM typed_orders
    UNION ALL
    SELECT id, 'payments', total,
           (SELECT coalesce(sum(as_money(amount)), 0) FROM (SELECT DISTINCT * FROM payments) p
            WHERE order_id = o.id AND p.status = 'paid')
    FROM typed_orders o
    WHERE status = 'paid'
)
SELECT order_id, check_name, expected::DECIMAL(28,2) AS expected, found::DECIMAL(28,2) AS found
FROM checks
WHERE expected IS NULL OR found IS NULL OR expected <> found
