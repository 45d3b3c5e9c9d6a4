WITH act AS (SELECT DISTINCT o.customer_id,
                    year(o.order_date) * 12 + month(o.order_date) - 1 AS m
             FROM live o JOIN cl l ON l.order_id = o.order_id WHERE o.customer_id IS NOT NULL),
first AS (SELECT customer_id, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT printf('%04d-%02d', f.cohort // 12, f.cohort % 12 + 1) AS cohort_month,
       CAST(a.m - f.cohort AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS active_customers,
       CAST({{ratio: count(*) ;; s.cohort_size ;; 1 ;; 100}} AS DECIMAL(10,1)) AS retention_pct
FROM act a JOIN first f ON f.customer_id = a.customer_id JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m - f.cohort, s.cohort_size ORDER BY 1, 2
