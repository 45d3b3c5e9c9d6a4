SELECT year, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: rev - lag(rev) OVER (ORDER BY year) ;; lag(rev) OVER (ORDER BY year) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS yoy_growth_pct
FROM (SELECT CAST(year(o.order_date) AS INTEGER) AS year, sum(l.line_total) AS rev
      FROM live o JOIN cl l ON l.order_id = o.order_id GROUP BY 1)
ORDER BY 1
