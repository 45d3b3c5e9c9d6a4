WITH s AS (SELECT o.customer_id, o.order_date, l.line_total FROM live o JOIN cl l ON l.order_id = o.order_id
           WHERE o.customer_id IS NOT NULL),
d AS (SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM s)),
h AS (SELECT customer_id, max(order_date) AS last_day, count(*) AS order_days, median(gap) AS usual,
             (SELECT max(order_date) FROM s) - max(order_date) AS quiet
      FROM d GROUP BY 1)
SELECT h.customer_id, c.customer_name, h.last_day AS last_order_date, h.order_days,
       CAST(h.usual AS DECIMAL(10,1)) AS usual_gap_days, CAST(h.quiet AS INTEGER) AS days_quiet,
       CAST((SELECT sum(line_total) FROM s WHERE s.customer_id = h.customer_id) AS DECIMAL(38,2)) AS revenue
FROM h LEFT JOIN cc c ON c.customer_id = h.customer_id
WHERE h.order_days >= 4 AND h.quiet > 3 * h.usual
ORDER BY revenue DESC NULLS LAST, h.customer_id
