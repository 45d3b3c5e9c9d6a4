SELECT c.customer_type, count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: sum(l.line_total) ;; count(l.line_total) ;; 2 ;; 1}} AS DECIMAL(38,2)) AS avg_line_value
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN cc c ON c.customer_id = o.customer_id
GROUP BY 1 ORDER BY sum(l.line_total) DESC, 1 NULLS LAST
