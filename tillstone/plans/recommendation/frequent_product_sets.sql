WITH RECURSIVE needed AS (
    SELECT greatest(3, (count(DISTINCT order_id) + 9999) // 10000) AS n FROM basket_items
), found(order_id, ids) AS (
    SELECT order_id, [product_id] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM found JOIN basket_items USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count
FROM found
WHERE len(ids) > 1
GROUP BY ids
