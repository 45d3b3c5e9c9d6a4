SELECT payment_method, count(*) AS orders,
       CAST({{ratio: count(*) ;; (SELECT count(*) FROM live) ;; 1 ;; 100}} AS DECIMAL(10,1)) AS share_pct
FROM live GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
