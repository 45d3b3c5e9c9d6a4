WITH ov AS (SELECT o.order_id, o.customer_id, sum(l.line_total) AS v
            FROM live o JOIN cl l ON l.order_id = o.order_id
            WHERE o.customer_id IS NOT NULL GROUP BY 1, 2 HAVING sum(l.line_total) IS NOT NULL),
st AS (SELECT customer_id, count(*) AS n, sum(v) AS s1, sum(v * v) AS s2
       FROM ov GROUP BY 1 HAVING count(*) >= 5)
SELECT ov.order_id, ov.customer_id, CAST(round(ov.v, 2) AS DECIMAL(38,2)) AS order_value,
       CAST({{ratio: st.s1 ;; st.n ;; 2 ;; 1}} AS DECIMAL(38,2)) AS customer_mean,
       CAST(round(((st.n * ov.v - st.s1) / st.n)
                  / (sqrt(CAST(st.n * st.s2 - st.s1 * st.s1 AS DOUBLE)) / st.n), 2)
            AS DECIMAL(10,2)) AS z_score
FROM ov JOIN st ON st.customer_id = ov.customer_id
WHERE st.n * ov.v - st.s1 > 0 AND st.n * st.s2 - st.s1 * st.s1 > 0
  AND (st.n * ov.v - st.s1) * (st.n * ov.v - st.s1) > 9 * (st.n * st.s2 - st.s1 * st.s1)
ORDER BY 2, 1
