WITH points AS (
    SELECT s.product_id, m.month, coalesce(sold, 0)::DOUBLE AS units
    FROM (SELECT product_id, min(month) AS starts FROM product_months GROUP BY ALL) s
    JOIN all_months m ON m.month BETWEEN starts AND (SELECT max(month) FROM product_months)
    LEFT JOIN product_months t ON t.product_id = s.product_id AND t.month = m.month
), splits AS (
    SELECT c.product_id, c.month AS shift_month,
           count(*) FILTER (p.month < c.month) AS early, count(*) FILTER (p.month >= c.month) AS late,
           avg(p.units) FILTER (p.month < c.month) AS mean_before,
           avg(p.units) FILTER (p.month >= c.month) AS mean_after,
           1 - (early * var_pop(p.units) FILTER (p.month < c.month)
                + late * var_pop(p.units) FILTER (p.month >= c.month)) / (count(*) * var_pop(p.units))
           AS explained_share
    FROM points c JOIN points p USING (product_id)
    GROUP BY c.product_id, c.month
    HAVING early >= 3 AND late >= 3 AND min(p.units) < max(p.units)
)
SELECT * EXCLUDE (early, late)
FROM splits
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(explained_share, 11) DESC, shift_month) = 1
