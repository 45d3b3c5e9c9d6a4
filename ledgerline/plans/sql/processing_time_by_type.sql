SELECT c.customer_type,
       CAST({{ratio: sum(o.processing_days) ;; count(o.processing_days) ;; 2 ;; 1}} AS DECIMAL(10,2))
         AS avg_processing_days
FROM live o JOIN cc c ON c.customer_id = o.customer_id
GROUP BY 1
