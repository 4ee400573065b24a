SELECT * FROM customer_figures
