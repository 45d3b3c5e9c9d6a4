SELECT 'customers' AS table_name, 'customer_name' AS column_name,
       count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM customers
UNION ALL SELECT 'employees', 'employee_name', count(*) FILTER (WHERE employee_name IS NULL)
FROM employees
UNION ALL SELECT 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL)
FROM products
UNION ALL SELECT 'order_headers', 'order_date', count(*) FILTER (WHERE order_date IS NULL)
FROM order_headers
UNION ALL SELECT 'order_lines', 'quantity', count(*) FILTER (WHERE quantity IS NULL)
FROM order_lines
