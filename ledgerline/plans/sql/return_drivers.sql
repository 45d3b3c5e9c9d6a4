WITH v AS (
  SELECT 'customer_type' AS dimension, c.customer_type AS value, o.order_status
  FROM co o JOIN cc c ON c.customer_id = o.customer_id
  UNION ALL SELECT 'state', c.state, o.order_status FROM co o JOIN cc c ON c.customer_id = o.customer_id
  UNION ALL SELECT 'region', e.region, o.order_status FROM co o JOIN employees e ON e.employee_id = o.employee_id
  UNION ALL SELECT 'payment_method', payment_method, order_status FROM co
  UNION ALL SELECT 'processing_days', CAST(processing_days AS VARCHAR), order_status FROM co
  UNION ALL SELECT 'category', k.category, o.order_status
  FROM co o JOIN (SELECT DISTINCT l.order_id, p.category FROM cl l JOIN pr p ON p.product_id = l.product_id) k
    ON k.order_id = o.order_id),
g AS (SELECT dimension, value, count(*) AS n, count(*) FILTER (order_status = 'Returned') AS r
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT count(*) FILTER (order_status = 'Returned') / count(*) AS p FROM co)
SELECT dimension, value, n AS orders, r AS returned_orders,
       CAST({{ratio: r ;; n ;; 1 ;; 100}} AS DECIMAL(10,1)) AS return_rate_pct,
       CASE WHEN p > 0 AND p < 1 THEN CAST(round((r - n * p) / sqrt(n * p * (1 - p)), 2) AS DECIMAL(10,2)) END AS z_score
FROM g, p
