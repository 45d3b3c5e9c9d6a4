SELECT CAST(row_number() OVER (ORDER BY rev DESC, customer_name NULLS LAST,
                                        customer_type NULLS LAST, city NULLS LAST) AS INTEGER)
         AS position,
       customer_name AS customer, customer_type AS type, city,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT c.customer_name, c.customer_type, c.city, sum(l.line_total) AS rev
      FROM live o JOIN cl l ON l.order_id = o.order_id JOIN cc c ON c.customer_id = o.customer_id
      GROUP BY 1, 2, 3
      ORDER BY rev DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT 15)
ORDER BY 1
