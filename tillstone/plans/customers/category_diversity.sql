SELECT customer_id, category_count FROM customer_figures
