SELECT customer_id, count(*) AS order_count, avg_ticket,
       first(id ORDER BY placed_at DESC, id DESC) FILTER (placed_at IS NOT NULL) AS last_order_id,
       max(placed_at) AS last_placed_at
FROM typed_orders JOIN mean_tickets USING (customer_id)
WHERE all_years
GROUP BY customer_id, avg_ticket
