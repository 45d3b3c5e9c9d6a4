WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
                  CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue,
                  CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS profit
           FROM lp GROUP BY 1),
rows AS (SELECT month, orders, revenue, profit, 0 AS is_total FROM m
         UNION ALL
         SELECT 'TOTAL', sum(orders), sum(revenue), sum(profit), 1 FROM m)
SELECT month, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(profit AS DECIMAL(38,2)) AS profit,
       CAST({{ratio: profit ;; revenue ;; 3 ;; 1}} AS DECIMAL(10,3)) AS margin
FROM rows ORDER BY is_total, month
