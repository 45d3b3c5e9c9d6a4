WITH city AS (SELECT c.city AS leader, sum(l.line_total) AS v
              FROM live o JOIN cl l ON l.order_id = o.order_id
              JOIN cc c ON c.customer_id = o.customer_id GROUP BY c.city, c.state
              ORDER BY v DESC, c.city NULLS LAST, c.state NULLS LAST LIMIT 1),
product AS (SELECT product_name AS leader, sum(line_total) AS v FROM lp
            GROUP BY product_name, category
            ORDER BY v DESC, product_name NULLS LAST, category NULLS LAST LIMIT 1),
region AS (SELECT region AS leader, sum(line_total) AS v FROM sf WHERE region IS NOT NULL
           GROUP BY region ORDER BY v DESC, region LIMIT 1),
category AS (SELECT category AS leader,
                    {{ratio: sum(profit) ;; sum(line_total) ;; 1 ;; 100}} AS v
             FROM lp GROUP BY category ORDER BY v DESC NULLS LAST, category NULLS LAST LIMIT 1)
SELECT 'city' AS dimension, leader, CAST(round(v, 2) AS DECIMAL(38,2)) AS value FROM city
UNION ALL SELECT 'product', leader, CAST(round(v, 2) AS DECIMAL(38,2)) FROM product
UNION ALL SELECT 'region', leader, CAST(round(v, 2) AS DECIMAL(38,2)) FROM region
UNION ALL SELECT 'category', leader, CAST(v AS DECIMAL(38,2)) FROM category
