SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
       CAST({{ratio: count(*) FILTER (WHERE order_status = 'Delivered') ;; count(*) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS delivery_rate_pct,
       CAST({{ratio: count(*) FILTER (WHERE order_status = 'Returned') ;; count(*) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS return_rate_pct,
       CAST({{ratio: count(*) FILTER (WHERE order_status = 'Cancelled') ;; count(*) ;; 1 ;; 100}}
            AS DECIMAL(10,1)) AS cancellation_rate_pct
FROM co
