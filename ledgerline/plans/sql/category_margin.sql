SELECT p.category,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum((l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct)), 2)
            AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: sum((l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct))
                  ;; sum(l.line_total) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS margin_pct
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN pr p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST
