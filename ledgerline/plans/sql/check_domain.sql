SELECT 'customers' AS table_name, 'customer_type' AS column_name, customer_type AS bad_value,
       count(*) AS rows
FROM customers WHERE customer_type NOT IN ('Wholesale', 'Retail') GROUP BY 3
UNION ALL
SELECT 'order_headers', 'order_status', order_status, count(*)
FROM order_headers WHERE order_status NOT IN ('Delivered', 'Cancelled', 'Returned') GROUP BY 3
ORDER BY 1, 2, 3
