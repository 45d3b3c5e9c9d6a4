SELECT CASE WHEN orders = 1 THEN 'One-Time Buyer' ELSE 'Repeat Buyer' END AS segment,
       count(*) AS customer_count,
       CAST({{ratio: sum(rev) ;; count(rev) ;; 2 ;; 1}} AS DECIMAL(38,2)) AS avg_spend_per_customer
FROM (SELECT o.customer_id, count(DISTINCT o.order_id) AS orders, sum(l.line_total) AS rev
      FROM live o JOIN cl l ON l.order_id = o.order_id GROUP BY 1)
GROUP BY 1 ORDER BY 1
