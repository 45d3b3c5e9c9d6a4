SELECT c.customer_type, o.payment_method, count(*) AS orders,
       CAST({{ratio: count(*) ;; sum(count(*)) OVER (PARTITION BY c.customer_type) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS share_pct
FROM live o JOIN cc c ON c.customer_id = o.customer_id
GROUP BY 1, 2
