SELECT o.employee_id, strftime(o.order_date, '%Y-%m') AS order_month,
       count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum((l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct)), 2)
            AS DECIMAL(38,2)) AS profit
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN pr p ON p.product_id = l.product_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
