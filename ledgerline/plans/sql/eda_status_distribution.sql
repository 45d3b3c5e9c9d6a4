SELECT order_status, count(*) AS order_count,
       CAST({{ratio: count(*) ;; (SELECT count(*) FROM co WHERE order_status IS NOT NULL) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS pct
FROM co WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
