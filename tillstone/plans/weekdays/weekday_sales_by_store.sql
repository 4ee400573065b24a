WITH traded AS (
    SELECT location_id, placed_at::DATE AS calendar_date, coalesce(sum(total), 0) AS sales
    FROM typed_orders
    WHERE channel = 'pos' AND location_id IS NOT NULL AND placed_at IS NOT NULL
    GROUP BY ALL
), sums AS (
    SELECT location_id, weekday_number, coalesce(sum(sales), 0) AS amount, count(*) AS n,
           count(*) - count(sales) AS days_without_orders
    FROM (SELECT DISTINCT location_id FROM traded) CROSS JOIN all_days
    LEFT JOIN traded USING (location_id, calendar_date)
    GROUP BY ALL
), averages AS (
    SELECT location_id, weekday_number,
           (sign(amount) * (((abs(amount) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(28,2) AS avg_daily_sales,
           days_without_orders
    FROM sums
)
SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY avg_daily_sales, weekday_number) = 1 AS is_worst
FROM averages
