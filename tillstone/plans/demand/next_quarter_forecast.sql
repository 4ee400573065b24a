WITH RECURSIVE ahead(product_id, horizon, month, recent) AS (
    SELECT p.product_id, 0, max(m.month), list(coalesce(sold, 0)::DOUBLE ORDER BY m.month DESC)[:3]
    FROM (SELECT product_id, min(month) AS starts FROM product_months GROUP BY product_id) p
    JOIN all_months m ON m.month BETWEEN starts AND (SELECT max(month) FROM product_months)
    LEFT JOIN product_months t ON t.product_id = p.product_id AND t.month = m.month
    GROUP BY p.product_id
    UNION ALL
    SELECT product_id, horizon + 1, (month + INTERVAL 1 MONTH)::DATE, list_prepend(list_avg(recent), recent)[:3]
    FROM ahead
    WHERE horizon < 3
)
SELECT product_id, horizon, month, recent[1] AS forecast FROM ahead WHERE horizon > 0
