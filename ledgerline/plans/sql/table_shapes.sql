SELECT 'customers' AS table_name, count(*) AS row_count, 10 AS column_count FROM customers
UNION ALL SELECT 'employees', count(*), 4 FROM employees
UNION ALL SELECT 'products', count(*), 8 FROM products
UNION ALL SELECT 'order_headers', count(*), 11 FROM order_headers
UNION ALL SELECT 'order_lines', count(*), 10 FROM order_lines
UNION ALL SELECT 'clean_customers', count(*), 7 FROM cc
UNION ALL SELECT 'clean_orders', count(*), 9 FROM co
UNION ALL SELECT 'clean_order_lines', count(*), 7 FROM cl
