SELECT strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT o.order_id) AS orders
FROM live o JOIN cl l ON l.order_id = o.order_id
GROUP BY 1 ORDER BY 1
