WITH b AS (SELECT o.customer_id, max(o.order_date) AS last, count(DISTINCT o.order_id) AS frequency,
                  sum(l.line_total) AS rev
           FROM live o JOIN cl l ON l.order_id = o.order_id
           WHERE o.customer_id IS NOT NULL GROUP BY 1),
latest AS (SELECT max(o.order_date) AS d FROM live o JOIN cl l ON l.order_id = o.order_id),
r AS (SELECT b.*, CAST(date_diff('day', last, (SELECT d FROM latest)) AS INTEGER) AS recency_days,
             (SELECT count(*) FROM b) AS n FROM b)
SELECT customer_id, recency_days, frequency, CAST(round(rev, 2) AS DECIMAL(38,2)) AS monetary,
       CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)) // n
            AS INTEGER) AS r_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)) // n
            AS INTEGER) AS f_score,
       CAST(1 + (5 * (row_number() OVER (ORDER BY rev NULLS FIRST, customer_id) - 1)) // n
            AS INTEGER) AS m_score
FROM r ORDER BY customer_id
