SELECT 'order_headers' AS table_name, strftime(CAST(order_date AS DATE), '%Y-%m') AS order_month,
       count(*) AS landed_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(ingested_at AS DATE)) > 7)
         AS late_rows,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(ingested_at AS DATE))) AS INTEGER)
         AS max_lag_days
FROM order_headers GROUP BY 2
UNION ALL
SELECT 'order_lines', strftime(o.order_date, '%Y-%m'), count(*),
       count(*) FILTER (WHERE date_diff('day', o.order_date, CAST(l.ingested_at AS DATE)) > 7),
       CAST(max(date_diff('day', o.order_date, CAST(l.ingested_at AS DATE))) AS INTEGER)
FROM order_lines l JOIN co o ON o.order_id = l.order_id GROUP BY 2
ORDER BY 1, 2
