SELECT order_month, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: rev - lag(rev) OVER (ORDER BY order_month) ;; lag(rev) OVER (ORDER BY order_month)
                  ;; 1 ;; 100}} AS DECIMAL(10,1))
         AS mom_growth_pct
FROM (SELECT strftime(o.order_date, '%Y-%m') AS order_month, sum(l.line_total) AS rev
      FROM live o JOIN cl l ON l.order_id = o.order_id GROUP BY 1)
ORDER BY 1
