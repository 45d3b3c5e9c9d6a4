WITH cities AS (SELECT c.city, c.state, sum(l.line_total) AS rev
                FROM live o JOIN cl l ON l.order_id = o.order_id
                JOIN cc c ON c.customer_id = o.customer_id GROUP BY 1, 2),
top AS (SELECT sum(rev) AS top FROM (SELECT rev FROM cities
        ORDER BY rev DESC, city NULLS LAST, state NULLS LAST LIMIT 5))
SELECT CAST(round(top, 2) AS DECIMAL(38,2)) AS top_revenue,
       CAST(round((SELECT sum(rev) FROM cities), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST({{ratio: top ;; (SELECT sum(rev) FROM cities) ;; 1 ;; 100}} AS DECIMAL(10,1))
         AS share_pct
FROM top
