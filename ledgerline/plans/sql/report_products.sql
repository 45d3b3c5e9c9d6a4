SELECT product_name AS product, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: sum(profit) ;; sum(line_total) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS margin_pct,
       CAST({{ratio: round(sum(profit), 2) ;; round(sum(line_total), 2) ;; 3 ;; 1}}
            AS DECIMAL(10,3)) AS margin
FROM lp GROUP BY 1, 2 ORDER BY sum(line_total) DESC, 1 NULLS LAST, 2 NULLS LAST
