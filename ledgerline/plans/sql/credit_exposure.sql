WITH owed AS (
  SELECT c.customer_id, c.customer_name, c.credit_terms_days, o.order_id, o.order_date,
         coalesce((SELECT sum(l.line_total) FROM cl l WHERE l.order_id = o.order_id), 0) AS value
  FROM live o JOIN cc c ON c.customer_id = o.customer_id
  WHERE c.credit_terms_days > 0 AND o.payment_method = 'Credit Terms'
    AND o.order_id IN (SELECT order_id FROM cl)),
-- What is owed on every single day that an order is open.
days AS (
  SELECT customer_id, d.day, sum(value) AS exposure
  FROM owed, LATERAL (SELECT order_date + CAST(unnest(generate_series(0, credit_terms_days - 1)) AS INTEGER) AS day) d
  GROUP BY 1, 2),
peaks AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exposure DESC, day) AS place FROM days)
SELECT o.customer_id, o.customer_name, o.credit_terms_days, count(*) AS credit_orders,
       CAST(any_value(p.exposure) AS DECIMAL(38,2)) AS peak_exposure, CAST(any_value(p.day) AS DATE) AS peak_date
FROM owed o JOIN peaks p ON p.customer_id = o.customer_id AND p.place = 1
GROUP BY 1, 2, 3
