WITH v AS (SELECT order_id, coalesce(sum(line_total), 0) AS value FROM cl GROUP BY 1),
h AS (
  SELECT o.order_id, count(q.order_id) AS past_orders, o.order_date - max(q.order_date) AS since,
         count(*) FILTER (q.order_status <> 'Cancelled' AND q.ship_date < o.order_date) AS shipped,
         count(*) FILTER (q.order_status = 'Returned' AND q.ship_date < o.order_date) AS returned,
         coalesce(sum(v.value) FILTER (q.order_status <> 'Cancelled' AND q.ship_date < o.order_date), 0) AS value
  FROM co o LEFT JOIN co q ON q.customer_id = o.customer_id AND q.order_date < o.order_date
  LEFT JOIN v ON v.order_id = q.order_id
  GROUP BY o.order_id, o.order_date),
k AS (SELECT DISTINCT o.order_id, l.product_id, o.order_date, o.ship_date, o.order_status
      FROM co o JOIN cl l ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL),
r AS (SELECT a.order_id, count(*) AS held, count(*) FILTER (b.order_status = 'Returned') AS returned
      FROM k a JOIN k b ON b.product_id = a.product_id AND b.ship_date < a.order_date AND b.order_status <> 'Cancelled'
      GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, h.past_orders, CAST(h.since AS INTEGER) AS days_since_last,
       h.shipped AS shipped_orders, h.returned AS returned_orders, CAST(h.value AS DECIMAL(38,2)) AS shipped_value,
       CAST({{ratio: r.returned ;; r.held ;; 2 ;; 100}} AS DECIMAL(10,2)) AS product_return_pct
FROM co o JOIN h ON h.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
