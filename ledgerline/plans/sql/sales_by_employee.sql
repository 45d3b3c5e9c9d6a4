SELECT e.employee_name, e.region, count(DISTINCT o.order_id) AS orders_handled,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue_generated
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN employees e ON e.employee_id = o.employee_id
GROUP BY 1, 2 ORDER BY sum(l.line_total) DESC, 1 NULLS LAST, 2 NULLS LAST
