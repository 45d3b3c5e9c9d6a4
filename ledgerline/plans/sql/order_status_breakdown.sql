SELECT order_status, count(*) AS order_count,
       CAST({{ratio: count(*) ;; (SELECT count(*) FROM co) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS pct_of_total
FROM co GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
