WITH rev AS (SELECT c.customer_type, sum(l.line_total) AS rev
             FROM live o JOIN cl l ON l.order_id = o.order_id
             JOIN cc c ON c.customer_id = o.customer_id GROUP BY 1),
cnt AS (SELECT customer_type, count(*) AS customers FROM cc GROUP BY 1)
SELECT cnt.customer_type, CAST(round(coalesce(rev.rev, 0), 2) AS DECIMAL(38,2)) AS revenue,
       CAST({{ratio: coalesce(rev.rev, 0) ;; (SELECT sum(rev) FROM rev) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS revenue_pct,
       cnt.customers,
       CAST({{ratio: cnt.customers ;; (SELECT count(*) FROM cc) ;; 1 ;; 100}} AS DECIMAL(10,1))
         AS customer_pct
FROM cnt LEFT JOIN rev ON rev.customer_type IS NOT DISTINCT FROM cnt.customer_type
