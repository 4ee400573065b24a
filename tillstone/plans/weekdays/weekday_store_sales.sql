SELECT row_number() OVER (ORDER BY avg_daily_sales, weekday_number)::INT AS rank, *
FROM (
    SELECT weekday_number, weekday_name, count(*) AS day_count,
           (sign(sum(sales)) * (((abs(sum(sales)) * 200)::HUGEINT + count(*)) // (2 * count(*)))
            * 0.01)::DECIMAL(28,2) AS avg_daily_sales
    FROM store_days
    GROUP BY ALL
)
