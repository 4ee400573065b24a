SELECT count(*) AS interactions, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT product_id) AS product_count,
       interactions / nullif(customer_count * product_count, 0) AS density
FROM bought
