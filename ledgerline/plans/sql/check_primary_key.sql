SELECT 'customers' AS table_name, 'customer_id' AS column_name,
       count(*) - count(DISTINCT customer_id) AS violations FROM customers
UNION ALL SELECT 'employees', 'employee_id', count(*) - count(DISTINCT employee_id) FROM employees
UNION ALL SELECT 'products', 'product_id', count(*) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'order_headers', 'order_id', count(*) - count(DISTINCT order_id) FROM order_headers
UNION ALL SELECT 'order_lines', 'order_item_id', count(*) - count(DISTINCT order_item_id)
FROM order_lines
