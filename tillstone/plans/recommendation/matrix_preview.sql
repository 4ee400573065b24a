SELECT row_no, column_no, customer_id, product_id, (b.product_id IS NOT NULL)::TINYINT AS purchased
FROM (SELECT DISTINCT customer_id, dense_rank() OVER (ORDER BY customer_id)::INT AS row_no
      FROM bought QUALIFY row_no <= 20)
CROSS JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id)::INT AS column_no
            FROM bought_products QUALIFY column_no <= 20)
LEFT JOIN bought b USING (customer_id, product_id)
