WITH po AS (
  SELECT lp.order_id, CAST(year(lp.order_date) AS INTEGER) AS year, c.customer_type,
         sum(lp.line_total) AS rev, sum(lp.profit) AS prof
  FROM lp LEFT JOIN cc c ON c.customer_id = lp.customer_id GROUP BY 1, 2, 3),
a AS (
  SELECT CASE WHEN GROUPING(year) = 0 THEN year END AS year,
         CASE WHEN GROUPING(customer_type) = 0 THEN customer_type END AS customer_type,
         GROUPING(customer_type) AS all_types,
         sum(rev) AS rev, sum(prof) AS prof, count(*) AS orders
  FROM po GROUP BY GROUPING SETS ((year, customer_type), (year), (customer_type), ())
  HAVING GROUPING(customer_type) = 1 OR customer_type IN ('Wholesale', 'Retail')),
years AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM live
          UNION ALL SELECT NULL),
grid AS (SELECT y.year, t.customer_type
         FROM years y, (VALUES ('Wholesale'), ('Retail'), (NULL)) t(customer_type)),
j AS (
  SELECT g.year, g.customer_type, a.rev, a.prof, coalesce(a.orders, 0) AS orders
  FROM grid g LEFT JOIN a ON g.year IS NOT DISTINCT FROM a.year
   AND ((g.customer_type IS NULL AND a.all_types = 1) OR g.customer_type = a.customer_type))
SELECT year, customer_type, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(prof, 2) AS DECIMAL(38,2)) AS profit, CAST(orders AS BIGINT) AS orders,
       CAST({{ratio: prof ;; rev ;; 1 ;; 100}} AS DECIMAL(10,1)) AS margin_pct,
       CAST({{ratio: rev ;; orders ;; 2 ;; 1}} AS DECIMAL(38,2)) AS avg_order_value
FROM j ORDER BY year NULLS LAST, customer_type NULLS LAST
