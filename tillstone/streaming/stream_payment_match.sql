WITH received AS (
    SELECT DISTINCT id, order_id, as_money(amount) AS amount, as_time(paid_at) AS paid_at
    FROM payments
    WHERE status = 'paid'
)
SELECT o.id AS order_id, total, count(amount) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS paid_amount, paid_amount >= total AS is_settled
FROM typed_orders o
LEFT JOIN received r ON r.order_id = o.id AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 168 HOUR
WHERE status IN ('paid', 'confirmed') AND placed_at IS NOT NULL AND total IS NOT NULL
GROUP BY o.id, total
