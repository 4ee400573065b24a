SELECT customer_id, avg_ticket FROM mean_tickets WHERE all_years
