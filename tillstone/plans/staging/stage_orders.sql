SELECT id, customer_id, location_id, channel, status, subtotal, discount_amount, total, placed_at, created_at,
       CASE WHEN placed_at IS NULL THEN 'bad_placed_at'
            WHEN total IS NULL THEN 'bad_total'
            WHEN status IN ('paid', 'confirmed', 'cancelled', 'draft') THEN NULL
            ELSE 'unknown_status' END AS reject_reason
FROM typed_orders
