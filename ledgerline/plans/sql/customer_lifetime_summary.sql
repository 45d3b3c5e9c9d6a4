SELECT c.customer_id, c.customer_name, c.customer_type,
       min(lp.order_date) AS first_order_date, max(lp.order_date) AS last_order_date,
       count(DISTINCT lp.order_id) AS orders,
       CAST(round(sum(lp.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(lp.profit), 2) AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: sum(lp.line_total) ;; count(DISTINCT lp.order_id) ;; 2 ;; 1}} AS DECIMAL(38,2))
         AS avg_order_value
FROM lp JOIN cc c ON c.customer_id = lp.customer_id
GROUP BY 1, 2, 3 ORDER BY 1
