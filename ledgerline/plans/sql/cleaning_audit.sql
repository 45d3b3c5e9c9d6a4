SELECT 'customers' AS table_name, 'duplicate_rows' AS rule,
       count(*) - count(DISTINCT customer_id) AS rows_affected FROM customers
UNION ALL SELECT 'customers', 'missing_credit_terms',
       count(*) FILTER (WHERE credit_terms_days IS NULL) FROM ck
UNION ALL SELECT 'orders', 'negative_total', count(*) FILTER (WHERE order_total < 0)
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                     ORDER BY ingested_at, source_file, line_no) AS rn FROM order_headers)
      WHERE rn = 1) h
UNION ALL SELECT 'orders', 'missing_employee', count(*) FILTER (WHERE employee_id IS NULL)
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                     ORDER BY ingested_at, source_file, line_no) AS rn FROM order_headers)
      WHERE rn = 1) h
UNION ALL SELECT 'orders', 'bad_ship_date',
       count(*) FILTER (WHERE CAST(ship_date AS DATE) <= CAST(order_date AS DATE))
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                     ORDER BY ingested_at, source_file, line_no) AS rn FROM order_headers)
      WHERE rn = 1) h
UNION ALL SELECT 'order_items', 'duplicate_rows', count(*) - count(DISTINCT order_item_id)
FROM order_lines
UNION ALL SELECT 'order_items', 'negative_quantity', count(*) FILTER (WHERE quantity < 0)
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id
                     ORDER BY ingested_at, source_file, line_no) AS rn FROM order_lines)
      WHERE rn = 1) k
