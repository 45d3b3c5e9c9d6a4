SELECT o.order_id, o.order_status, coalesce(x.n, 0) AS line_count,
       CAST(CASE WHEN o.order_status = 'Cancelled' OR x.n IS NULL THEN 0
                 ELSE coalesce(x.total, 0) END AS DECIMAL(38,2)) AS order_total
FROM co o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(line_total) AS total FROM cl GROUP BY 1) x
  ON x.order_id = o.order_id
