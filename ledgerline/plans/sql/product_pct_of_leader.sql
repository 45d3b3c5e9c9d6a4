WITH top AS (SELECT product_name, category, sum(line_total) AS rev FROM lp GROUP BY 1, 2
             ORDER BY rev DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 8)
SELECT product_name, category, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: rev ;; max(rev) OVER () ;; 0 ;; 100}} AS INTEGER) AS pct_of_leader
FROM top ORDER BY rev DESC, 1 NULLS LAST, 2 NULLS LAST
