SELECT e.employee_name AS employee, e.region, count(DISTINCT lp.order_id) AS orders,
       CAST(round(sum(lp.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(lp.profit), 2) AS DECIMAL(38,2)) AS profit
FROM lp JOIN employees e ON e.employee_id = lp.employee_id
GROUP BY 1, 2 ORDER BY sum(lp.line_total) DESC, 1 NULLS LAST, 2 NULLS LAST
