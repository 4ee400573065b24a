WITH counted AS (
    SELECT customer_id, total, placed_at,
           date_trunc('month', min(placed_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM typed_orders
    WHERE status IN ('paid', 'confirmed') AND customer_id IS NOT NULL AND placed_at IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(datediff('month', cohort_month, (SELECT max(placed_at) FROM counted)) + 1))::INT
           AS months_since
    FROM counted
    GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue, count(DISTINCT customer_id) / cohort_size AS retention
FROM grid g
LEFT JOIN counted c ON c.cohort_month = g.cohort_month AND datediff('month', c.cohort_month, placed_at) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
