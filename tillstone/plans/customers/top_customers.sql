SELECT * FROM best_customers
