WITH r AS (SELECT e.employee_name AS employee, e.region, count(DISTINCT lp.order_id) AS orders,
                  CAST(round(sum(lp.line_total), 2) AS DECIMAL(38,2)) AS revenue,
                  CAST(round(sum(lp.profit), 2) AS DECIMAL(38,2)) AS profit
           FROM lp JOIN employees e ON e.employee_id = lp.employee_id GROUP BY 1, 2)
SELECT employee, region, CAST(orders AS BIGINT) AS orders, revenue, profit FROM r
UNION ALL
SELECT 'TOTAL', NULL, CAST(sum(orders) AS BIGINT), CAST(sum(revenue) AS DECIMAL(38,2)),
       CAST(sum(profit) AS DECIMAL(38,2)) FROM r
