SELECT category, CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: sum(profit) ;; sum(line_total) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS margin_pct,
       CAST({{ratio: sum(line_total) ;; (SELECT sum(line_total) FROM lp) ;; 1 ;; 100}} AS DECIMAL(10,1))
         AS revenue_share_pct
FROM lp GROUP BY 1 ORDER BY sum(line_total) DESC, 1 NULLS LAST
