SELECT month, orders, revenue, profit,
       CAST({{ratio: profit ;; revenue ;; 3 ;; 1}} AS DECIMAL(10,3)) AS margin
FROM (SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
             CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue,
             CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS profit
      FROM lp GROUP BY 1)
ORDER BY 1
