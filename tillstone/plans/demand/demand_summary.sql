SELECT name_key, count(DISTINCT product_id) AS products_sold, count(*) AS line_count,
       sum(quantity)::DECIMAL(28,3) AS total_quantity
FROM sale_lines JOIN keyed_products ON id = product_id
WHERE name_key IS NOT NULL
GROUP BY name_key
