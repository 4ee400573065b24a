WITH RECURSIVE edges AS MATERIALIZED (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers,
           count(*) OVER (PARTITION BY customer_id) AS owned
    FROM bought
), seeds AS MATERIALIZED (
    SELECT product_id, is_seed / nullif(sum(is_seed) OVER (), 0) AS share
    FROM (SELECT product_id, (name_key IS NOT DISTINCT FROM 'guincho elétrico 2604')::INT AS is_seed
          FROM bought_products JOIN keyed_products ON id = product_id)
), walk(step, product_id, score) AS (
    SELECT 0, product_id, share FROM seeds WHERE share IS NOT NULL
    UNION ALL
    SELECT step + 1, product_id, 0.85 * sum(received / owned) + 0.15 * share
    FROM (SELECT step, customer_id, sum(score / buyers) AS received
          FROM walk JOIN edges USING (product_id) WHERE step < 10 GROUP BY step, customer_id)
    JOIN edges USING (customer_id)
    JOIN seeds USING (product_id)
    GROUP BY step, product_id, share
)
SELECT product_id, score FROM walk WHERE step = 10
