WITH k AS (SELECT count(DISTINCT order_id) AS orders, sum(line_total) AS rev FROM lp),
e AS (SELECT count(*) AS reps FROM employees)
SELECT e.reps,
       CAST({{ratio: k.orders ;; e.reps ;; 1 ;; 1}} AS DECIMAL(20,1)) AS avg_orders_per_rep,
       CAST({{ratio: k.rev ;; e.reps ;; 2 ;; 1}} AS DECIMAL(38,2)) AS avg_revenue_per_rep
FROM k, e
