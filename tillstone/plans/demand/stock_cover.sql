WITH counts AS (
    SELECT product_variant_id, location_id, as_number(quantity_on_hand) AS units, as_time(updated_at) AS counted_at
    FROM stock_levels
), latest AS (
    FROM counts
    WHERE units IS NOT NULL AND counted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_variant_id, location_id ORDER BY counted_at DESC, units) = 1
), figures AS (
    SELECT p.id AS product_id,
           (SELECT coalesce(sum(sold), 0) / 3 FROM product_months t
            WHERE t.product_id = p.id AND datediff('month', month, (SELECT max(month) FROM product_months)) < 3)
           AS forecast,
           (SELECT coalesce(sum(units), 0)::DECIMAL(28,3)
            FROM latest JOIN product_variants v ON v.id = product_variant_id WHERE v.product_id = p.id) AS on_hand
    FROM products p
)
SELECT *, CASE WHEN forecast > 0 THEN on_hand / forecast END AS months_of_cover,
       greatest(forecast - on_hand, 0) AS shortfall
FROM figures
