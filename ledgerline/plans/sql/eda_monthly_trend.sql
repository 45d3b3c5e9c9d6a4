SELECT order_month, CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue
FROM sf WHERE order_month IS NOT NULL GROUP BY 1 ORDER BY 1
