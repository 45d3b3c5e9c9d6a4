SELECT CAST(round(sum(r.line_total), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(r.profit_r) AS DECIMAL(38,2)) AS total_profit,
       CAST({{ratio: sum(r.profit_r) ;; sum(r.line_total) ;; 3 ;; 1}} AS DECIMAL(10,3)) AS margin,
       count(DISTINCT r.order_id) AS total_orders,
       CAST({{ratio: sum(r.line_total) ;; count(DISTINCT r.order_id) ;; 2 ;; 1}} AS DECIMAL(38,2))
         AS avg_order_value,
       CAST((SELECT {{ratio: count(*) FILTER (WHERE order_status = 'Returned') ;; count(*) ;; 3 ;; 1}}
             FROM co) AS DECIMAL(10,3)) AS return_rate
FROM (SELECT lp.order_id, lp.line_total, round(lp.profit, 2) AS profit_r
      FROM lp JOIN cc c ON c.customer_id = lp.customer_id
      JOIN employees e ON e.employee_id = lp.employee_id) r
