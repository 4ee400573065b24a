WITH parsed AS (
    SELECT as_time(created_at) AS recorded, as_money(total) AS amount, trim(total, ' ') AS written FROM shop_orders
)
SELECT count(*) AS total_rows,
       (SELECT count(*)::INT FROM (DESCRIBE shop_orders)) AS column_count,
       min(recorded) AS min_date, max(recorded) AS max_date, min(amount) AS min_total, max(amount) AS max_total,
       min(written) FILTER (amount IS NOT NULL) AS min_total_text,
       max(written) FILTER (amount IS NOT NULL) AS max_total_text,
       avg(amount) AS avg_total
FROM parsed
