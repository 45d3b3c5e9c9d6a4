SELECT product_id, product_name, category, count(*) AS lines,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_lines,
       CAST(round(coalesce(sum(line_total) FILTER (WHERE order_status = 'Returned'), 0), 2)
            AS DECIMAL(38,2)) AS returned_revenue,
       CAST({{ratio: count(*) FILTER (WHERE order_status = 'Returned') ;; count(*) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS return_rate_pct
FROM lp GROUP BY 1, 2, 3 ORDER BY 7 DESC, 1
