SELECT category, CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: sum(profit) ;; sum(line_total) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS margin_pct
FROM sf WHERE category IS NOT NULL GROUP BY 1 ORDER BY 4 NULLS LAST, 1
