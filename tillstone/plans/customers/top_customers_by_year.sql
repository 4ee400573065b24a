WITH ranked AS (
    SELECT order_year::INT AS order_year,
           row_number() OVER (PARTITION BY order_year ORDER BY avg_ticket DESC NULLS LAST, customer_id)::INT AS rank,
           customer_id, avg_ticket, category_count
    FROM (SELECT customer_id, year(placed_at) AS order_year, count(DISTINCT category_id) AS category_count
          FROM joined_lines GROUP BY ALL)
    JOIN mean_tickets USING (customer_id, order_year)
    WHERE category_count >= 13
    QUALIFY rank <= 10
)
SELECT r.*, earlier.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.customer_id = r.customer_id AND earlier.order_year = r.order_year - 1
