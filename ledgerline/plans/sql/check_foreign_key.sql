SELECT 'order_headers' AS child_table, 'customer_id' AS column_name, 'customers' AS parent_table,
       count(*) AS violations, count(DISTINCT customer_id) AS missing_values
FROM co WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_headers', 'employee_id', 'employees', count(*), count(DISTINCT employee_id)
FROM co WHERE employee_id IS NOT NULL
  AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'order_id', 'order_headers', count(*), count(DISTINCT order_id)
FROM cl WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'product_id', 'products', count(*), count(DISTINCT product_id)
FROM cl WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
