WITH history AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM bought
    WHERE year(first_month) < 2026
), lists AS (
    SELECT a.product_id, b.product_id AS entry,
           row_number() OVER (PARTITION BY a.product_id
                              ORDER BY count(*) * count(*) / b.buyers DESC, b.product_id)::INT AS rank
    FROM history a JOIN history b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, b.buyers
    QUALIFY rank <= 5
), outcomes AS (
    SELECT rank, product_id,
           NOT EXISTS (FROM history o WHERE o.customer_id = h.customer_id AND o.product_id = entry) AS offered,
           EXISTS (FROM valid_lines l WHERE l.customer_id = h.customer_id AND l.product_id = entry
                   AND month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01') AS taken
    FROM lists JOIN history h USING (product_id)
)
SELECT rank, count(DISTINCT product_id) AS list_count, count(*) FILTER (offered) AS offers,
       count(*) FILTER (offered AND taken) AS hits, hits / nullif(offers, 0) AS hit_rate
FROM outcomes
GROUP BY rank
