WITH s AS (
  SELECT year(o.order_date) AS y, l.product_id AS p, c.customer_type AS t, CAST(sum(l.quantity) AS HUGEINT) AS u,
         CAST(sum(l.quantity * l.unit_price) * 100 AS HUGEINT) AS g, CAST(sum(l.line_total) * 100 AS HUGEINT) AS r
  FROM live o JOIN cl l ON l.order_id = o.order_id LEFT JOIN cc c ON c.customer_id = o.customer_id
  WHERE l.line_total IS NOT NULL GROUP BY 1, 2, 3),
ys AS (SELECT y, lag(y) OVER (ORDER BY y) AS y0 FROM (SELECT DISTINCT y FROM s)),
k AS (SELECT DISTINCT ys.y, ys.y0, s.p, s.t FROM ys JOIN s ON s.y = ys.y OR s.y = ys.y0 WHERE ys.y0 IS NOT NULL),
b AS (
  SELECT k.y, k.p, k.t, coalesce(a.u, 0) AS u0, coalesce(a.g, 0) AS g0, coalesce(a.r, 0) AS r0,
         coalesce(z.u, 0) AS u1, coalesce(z.g, 0) AS g1, coalesce(z.r, 0) AS r1
  FROM k LEFT JOIN s a ON a.y = k.y0 AND a.p IS NOT DISTINCT FROM k.p AND a.t IS NOT DISTINCT FROM k.t
  LEFT JOIN s z ON z.y = k.y AND z.p IS NOT DISTINCT FROM k.p AND z.t IS NOT DISTINCT FROM k.t),
-- Amounts are in hundredths; each effect is a whole numerator over a whole denominator.
e AS (SELECT *, u0 <> 0 AND g0 <> 0 AND u1 <> 0 AND g1 <> 0 AS sold FROM b)
SELECT y AS year, p AS product_id, t AS customer_type, CAST(r0 * 0.01 AS DECIMAL(38,2)) AS revenue_before,
       CAST(r1 * 0.01 AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN sold THEN {{ratio: r0 * (u1 - u0) ;; u0 * 100 ;; 2 ;; 1}} ELSE 0 END AS DECIMAL(38,2)) AS volume_effect,
       CAST(CASE WHEN sold THEN {{ratio: r0 * (g1 * u0 - u1 * g0) ;; g0 * u0 * 100 ;; 2 ;; 1}} ELSE 0 END AS DECIMAL(38,2)) AS price_effect,
       CAST(CASE WHEN sold THEN {{ratio: r1 * g0 - r0 * g1 ;; g0 * 100 ;; 2 ;; 1}} ELSE 0 END AS DECIMAL(38,2)) AS discount_effect,
       CAST(CASE WHEN sold THEN 0 ELSE (r1 - r0) * 0.01 END AS DECIMAL(38,2)) AS assortment_effect
FROM e
