SELECT c.customer_name AS customer, c.customer_type AS type, c.city,
       count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN cc c ON c.customer_id = o.customer_id
GROUP BY 1, 2, 3
ORDER BY sum(l.line_total) DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 20
