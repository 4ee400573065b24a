-- Subqueries that the cross-checks share. Each may use those above it.

typed_orders AS (
    SELECT id, customer_id, location_id, status, lower(channel) AS channel,
           as_time(placed_at) AS placed_at, as_time(created_at) AS created_at, as_money(subtotal) AS subtotal,
           as_money(discount_amount) AS discount_amount, as_money(total) AS total
    FROM shop_orders
)

joined_lines AS (
    SELECT i.id AS line_id, i.order_id, i.product_variant_id, as_number(i.quantity) AS quantity,
           as_money(i.line_total) AS line_total, o.customer_id, o.status, o.channel, o.placed_at,
           date_trunc('month', o.placed_at)::DATE AS month, p.id AS product_id, p.name AS product_name,
           p.category_id
    FROM order_items i
    JOIN typed_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
)

valid_lines AS (
    SELECT * FROM joined_lines WHERE status IN ('paid', 'confirmed')
)

sale_lines AS (
    SELECT * FROM valid_lines WHERE placed_at IS NOT NULL AND quantity IS NOT NULL
)

keyed_products AS (
    SELECT *, nullif(replace(lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                             'ß', 'ss'), '') AS name_key
    FROM products
)

mean_tickets AS (
    SELECT customer_id, year(placed_at) AS order_year, grouping(year(placed_at)) = 1 AS all_years,
           (sign(sum(total)) * (((abs(sum(total)) * 200)::HUGEINT + count(total)) // (2 * count(total)))
            * 0.01)::DECIMAL(18,2) AS avg_ticket
    FROM typed_orders
    WHERE customer_id IS NOT NULL
    GROUP BY GROUPING SETS ((customer_id), (customer_id, year(placed_at)))
)

customer_figures AS (
    SELECT customer_id, avg_ticket, count(DISTINCT category_id) AS category_count
    FROM joined_lines JOIN mean_tickets USING (customer_id)
    WHERE all_years
    GROUP BY ALL
)

best_customers AS (
    SELECT row_number() OVER (ORDER BY avg_ticket DESC NULLS LAST, customer_id)::INT AS rank, *
    FROM customer_figures
    WHERE category_count >= 13
    QUALIFY rank <= 10
)

all_days AS (
    SELECT d::DATE AS calendar_date, isodow(d)::INT AS weekday_number,
           ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
            'Domingo'][isodow(d)] AS weekday_name
    FROM (SELECT unnest(generate_series(min(placed_at)::DATE, max(placed_at)::DATE, INTERVAL 1 DAY)) AS d
          FROM typed_orders)
)

store_days AS (
    SELECT calendar_date AS sale_date, weekday_number, weekday_name, count(id) AS order_count,
           coalesce(sum(total), 0)::DECIMAL(28,2) AS sales
    FROM all_days LEFT JOIN (FROM typed_orders WHERE channel = 'pos') ON placed_at::DATE = calendar_date
    GROUP BY ALL
)

all_months AS (
    SELECT unnest(generate_series(min(month), greatest(max(month), DATE '2026-03-01'), INTERVAL 1 MONTH))::DATE
           AS month
    FROM sale_lines
)

product_months AS (
    SELECT product_id, month, sum(quantity) AS sold FROM sale_lines GROUP BY ALL
)

product_series AS (
    SELECT s.product_id, m.month, coalesce(sold, 0)::DECIMAL(28,3) AS actual,
           datediff('month', starts, m.month) AS age, starts, ends
    FROM (SELECT product_id, min(month) AS starts, max(month) AS ends FROM product_months GROUP BY ALL) s
    JOIN all_months m ON m.month BETWEEN starts AND ends
    LEFT JOIN product_months t ON t.product_id = s.product_id AND t.month = m.month
)

test_forecasts AS (
    SELECT product_id, month, actual::DOUBLE AS actual,
           avg(actual) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
           AS forecast
    FROM product_series
    QUALIFY age > 0 AND month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01'
)

category_series AS (
    SELECT s.category_id, m.month, datediff('month', starts, m.month) AS age, ends,
           coalesce(sum(quantity), 0)::DECIMAL(28,3) AS actual
    FROM (SELECT category_id, min(month) AS starts, max(month) AS ends
          FROM sale_lines WHERE category_id IS NOT NULL GROUP BY ALL) s
    JOIN all_months m ON m.month >= starts
    LEFT JOIN sale_lines l ON l.category_id = s.category_id AND l.month = m.month
    GROUP BY ALL
)

featured_forecasts AS (
    WITH pooled AS (
        SELECT month, sum(sold) AS sold
        FROM product_months JOIN keyed_products ON id = product_id
        WHERE name_key = 'lampião de proa 318'
        GROUP BY ALL
    )
    SELECT month, avg(coalesce(sold, 0)) OVER earlier AS forecast, coalesce(sold, 0)::DOUBLE AS actual,
           array_to_string(list(strftime(month, '%Y-%m')) OVER earlier, ', ') AS months_used,
           array_to_string(list(trunc(coalesce(sold, 0))::BIGINT) OVER earlier, ', ') AS values_used
    FROM all_months LEFT JOIN pooled USING (month)
    WHERE month >= (SELECT min(month) FROM pooled)
    WINDOW earlier AS (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01'
)

bought AS (
    SELECT customer_id, product_id, product_name, min(month) AS first_month
    FROM valid_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)

bought_products AS (
    SELECT product_id, product_name, count(*) AS buyers FROM bought GROUP BY ALL
)

product_pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, b.product_name AS other_name, a.buyers,
           b.buyers AS other_buyers, coalesce(s.shared, 0) AS shared_buyers,
           shared_buyers / sqrt(a.buyers * b.buyers) AS similarity
    FROM bought_products a
    CROSS JOIN bought_products b
    LEFT JOIN (SELECT x.product_id, y.product_id AS other_id, count(*) AS shared
               FROM bought x JOIN bought y USING (customer_id) GROUP BY ALL) s
           ON s.product_id = a.product_id AND s.other_id = b.product_id
)

ranked_pairs AS (
    SELECT *, row_number() OVER (
               PARTITION BY product_id ORDER BY shared_buyers * shared_buyers / other_buyers DESC, other_product_id
           )::INT AS rank
    FROM product_pairs
    WHERE product_id <> other_product_id
)

featured_ranking AS (
    SELECT rank, other_product_id AS product_id, other_name AS product_name, similarity
    FROM ranked_pairs r
    WHERE rank <= 5 AND r.product_id = (
        SELECT min(id) FROM keyed_products JOIN bought_products ON product_id = id
        WHERE name_key = 'guincho elétrico 2604'
    )
)

basket_items AS (
    SELECT DISTINCT order_id, product_id FROM valid_lines
)

order_versions AS (
    SELECT *, as_time(updated_at) AS changed_at FROM (FROM shop_orders UNION ALL BY NAME FROM order_updates)
)

current_orders AS (
    SELECT * EXCLUDE (changed_at)
    FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
)

attribute_texts AS (
    SELECT product_variant_id, attribute_id, name, data_type,
           CASE WHEN lower(trim(value, ' ')) NOT IN ('', 'n/d', 'a definir') THEN lower(trim(value, ' ')) END
           AS cleaned
    FROM variant_attribute_values JOIN attribute_defs ON id = attribute_id
)

csv_texts AS (
    SELECT file_id, folder, file_name, file_name[:-5] AS table_name, strlen(content) AS size_bytes,
           regexp_replace(content, '^\x{FEFF}', '') AS body
    FROM landing_files
    WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/')
)

csv_records AS (
    WITH tokens AS (
        -- A token is a field with the comma or line end after it. A last line end is always added.
        SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
        FROM (SELECT file_id, regexp_extract_all(body || chr(13) || chr(10),
                                                 '"(?:[^"]|"")*"(?:,|\r?\n)|[^,\n]*[,\n]') AS parts
              FROM csv_texts)
    ), placed AS (
        SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
               count(*) FILTER (suffix(token, chr(10))) OVER (
                   PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS record_no
        FROM tokens
    )
    SELECT file_id, record_no,
           list(CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                ORDER BY token_no) AS fields,
           bool_or(prefix(field, '"') AND NOT regexp_full_match(field, '"(?:[^"]|"")*"')) AS broken
    FROM placed
    GROUP BY file_id, record_no
    HAVING count(*) > 1 OR max(field) <> ''
)

csv_summaries AS (
    SELECT t.*, h.fields AS header, coalesce(d.record_count, 0) AS record_count,
           coalesce(d.broken, false) AS broken, coalesce(d.widths, []) AS widths
    FROM csv_texts t
    LEFT JOIN (FROM csv_records WHERE record_no = 0 AND NOT broken) h USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS record_count, bool_or(broken) AS broken,
                      list(DISTINCT len(fields)) AS widths
               FROM csv_records WHERE record_no > 0 GROUP BY file_id) d USING (file_id)
)

derived_layouts AS (
    SELECT table_name, arg_min(header, folder) AS names, min(folder) AS source_folder
    FROM csv_summaries
    WHERE len(list_distinct([lower(n) FOR n IN header IF regexp_matches(n, '[^\t-\r\x85\pZ]')])) = len(header)
    GROUP BY table_name
)

load_outcomes AS (
    WITH checked AS (
        SELECT *, header IS NULL OR names IS NULL OR broken OR (record_count > 0 AND widths <> [len(names)]) AS bad
        FROM csv_summaries LEFT JOIN derived_layouts USING (table_name)
    ), decided AS (
        SELECT *, CASE WHEN bool_or(bad) OVER earlier THEN 'skipped' WHEN bad THEN 'failed' ELSE 'loaded' END
                  AS status
        FROM checked
        WINDOW earlier AS (PARTITION BY folder ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT folder, file_name, table_name, status, if(status = 'loaded', record_count, 0) AS rows_loaded
    FROM decided
)

expected_layouts AS (
    SELECT replace(table_name, 'shop_', '') AS table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns c
    WHERE c.table_name IN ('customers', 'order_items', 'shop_orders', 'payments', 'product_variants', 'products')
    GROUP BY ALL
)

conforming_files AS (
    SELECT *
    FROM csv_summaries JOIN expected_layouts USING (table_name)
    WHERE header = names AND NOT broken AND (record_count = 0 OR widths = [len(names)])
)

conforming_records AS (
    SELECT folder, table_name, fields FROM conforming_files JOIN csv_records USING (file_id) WHERE record_no > 0
)

load_totals AS (
    SELECT coalesce(table_name, 'TOTAL') AS table_name, count(file_id) AS files_loaded,
           coalesce(sum(record_count), 0)::BIGINT AS rows_loaded
    FROM expected_layouts e LEFT JOIN conforming_files USING (table_name)
    GROUP BY ROLLUP (e.table_name)
)
