SELECT o.order_id, o.order_status, o.order_total AS stored_total,
       CAST(CASE WHEN o.order_status = 'Cancelled' OR x.n IS NULL THEN 0
                 ELSE coalesce(x.total, 0) END AS DECIMAL(38,2)) AS rebuilt_total,
       CAST(o.order_total - CASE WHEN o.order_status = 'Cancelled' OR x.n IS NULL THEN 0
                                 ELSE coalesce(x.total, 0) END AS DECIMAL(38,2)) AS difference
FROM co o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(line_total) AS total FROM cl GROUP BY 1) x
  ON x.order_id = o.order_id
WHERE o.order_total IS NULL OR o.order_total <> CASE WHEN o.order_status = 'Cancelled' OR x.n IS NULL
                                                     THEN 0 ELSE coalesce(x.total, 0) END
