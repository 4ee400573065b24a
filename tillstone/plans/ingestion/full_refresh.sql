WITH different AS (
    SELECT DISTINCT table_name, [nullif(field, '') FOR field IN fields] AS f FROM conforming_records
), o AS (
    SELECT id, channel, customer_id, status, as_money(total) AS total, as_time(placed_at) AS placed_at
    FROM (SELECT f[1] AS id, f[3] AS channel, f[4] AS customer_id, f[7] AS status, f[10] AS total,
                 f[11] AS placed_at
          FROM different WHERE table_name = 'orders')
), l AS (
    SELECT customer_id, placed_at, product_id, category_id, as_number(i.quantity) AS quantity,
           status IN ('paid', 'confirmed') AS is_valid
    FROM (SELECT f[2] AS order_id, f[3] AS variant_id, f[4] AS quantity
          FROM different WHERE table_name = 'order_items') i
    JOIN o ON o.id = order_id
    JOIN (SELECT f[1] AS variant_id, f[2] AS product_id FROM different WHERE table_name = 'product_variants')
         USING (variant_id)
    JOIN (SELECT f[1] AS product_id, f[5] AS category_id FROM different WHERE table_name = 'products')
         USING (product_id)
), figures(dataset, size, measure) AS (
    SELECT 'customer_metrics', count(*), sum(n)
    FROM (SELECT count(DISTINCT category_id)::DECIMAL(18,3) AS n
          FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id)
    UNION ALL
    SELECT 'daily_sales', max(placed_at)::DATE - min(placed_at)::DATE + 1,
           sum(total) FILTER (lower(channel) = 'pos')
    FROM o WHERE placed_at IS NOT NULL
    UNION ALL
    SELECT 'monthly_demand', sum(n), sum(units)
    FROM (SELECT datediff('month', min(placed_at), max(placed_at)) + 1 AS n, sum(quantity) AS units
          FROM l WHERE is_valid AND placed_at IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id)
    UNION ALL
    SELECT 'interactions', count(*), count(*)
    FROM (SELECT DISTINCT customer_id, product_id FROM l WHERE is_valid AND customer_id IS NOT NULL)
)
SELECT dataset, coalesce(size, 0)::BIGINT AS row_count, coalesce(measure, 0)::DECIMAL(28,3) AS measure_sum
FROM figures
