WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n, count(DISTINCT order_id) OVER () AS baskets
    FROM basket_items
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders, count(*) / a.baskets AS support,
       count(*) / a.n AS confidence, count(*) / a.n / (b.n / a.baskets) AS lift
FROM sized a JOIN sized b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n, a.baskets
HAVING count(*) >= 3
