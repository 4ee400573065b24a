SELECT folder, fields[1] AS id, fields[2] AS order_id, fields[3] AS product_variant_id, fields[4] AS quantity,
       fields[5] AS unit_price, fields[6] AS icms_rate, fields[7] AS ipi_rate, fields[8] AS line_total
FROM conforming_records
WHERE table_name = 'order_items'
