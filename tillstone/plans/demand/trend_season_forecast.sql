WITH seasons AS (
    SELECT category_id, month(month) AS season, count(*) AS n, avg(age) AS mean_age, avg(actual) AS mean_actual,
           regr_sxy(actual, age) AS sxy, regr_sxx(actual, age) AS sxx
    FROM category_series
    WHERE year(month) < 2026
    GROUP BY ALL
), slopes AS (
    SELECT category_id, sum(sxy) / sum(sxx) AS slope FROM seasons GROUP BY category_id HAVING sum(n) >= 24
)
SELECT category_id, month, mean_actual + slope * (age - mean_age) AS forecast, actual::DOUBLE AS actual
FROM category_series JOIN slopes USING (category_id) JOIN seasons USING (category_id)
WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01' AND season = month(month)
