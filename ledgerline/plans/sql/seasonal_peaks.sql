SELECT month_of_year, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM (SELECT CAST(month(o.order_date) AS INTEGER) AS month_of_year, sum(l.line_total) AS rev
      FROM live o JOIN cl l ON l.order_id = o.order_id GROUP BY 1)
ORDER BY 3, 1
