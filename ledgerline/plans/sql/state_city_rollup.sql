SELECT CASE GROUPING(c.state, c.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
         AS level,
       c.state, c.city, count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS revenue
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN cc c ON c.customer_id = o.customer_id
GROUP BY ROLLUP (c.state, c.city)
