SELECT category, order_month, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: rev - lag(rev) OVER (PARTITION BY category ORDER BY order_month)
                  ;; lag(rev) OVER (PARTITION BY category ORDER BY order_month) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS mom_growth_pct
FROM (SELECT category, strftime(order_date, '%Y-%m') AS order_month, sum(line_total) AS rev
      FROM lp GROUP BY 1, 2)
ORDER BY 1 NULLS LAST, 2
