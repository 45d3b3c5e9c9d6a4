-- Clean tables from the landed ones: earliest landed row per key, then the
-- same repairs as the Spark cleaning jobs; shared joins of live sales and
-- the analysis fact.
co AS (
  SELECT order_id, customer_id, coalesce(employee_id, 'UNKNOWN') AS employee_id,
         od AS order_date,
         CASE WHEN sd <= od THEN od + 2 ELSE sd END AS ship_date,
         order_status, payment_method,
         abs(CAST(order_total AS DECIMAL(12,2))) AS order_total,
         CAST(date_diff('day', od, CASE WHEN sd <= od THEN od + 2 ELSE sd END) AS INTEGER)
           AS processing_days
  FROM (SELECT *, CAST(order_date AS DATE) AS od, CAST(ship_date AS DATE) AS sd,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY ingested_at, source_file, line_no) AS rn
        FROM order_headers)
  WHERE rn = 1),
cl AS (
  SELECT order_item_id, order_id, product_id, CAST(abs(quantity) AS INTEGER) AS quantity,
         CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(discount_pct AS DECIMAL(5,3)) AS discount_pct,
         CAST(round(abs(quantity) * CAST(unit_price AS DECIMAL(10,2))
                    * (1 - CAST(discount_pct AS DECIMAL(5,3))), 2) AS DECIMAL(12,2)) AS line_total
  FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id
                                     ORDER BY ingested_at, source_file, line_no) AS rn
        FROM order_lines)
  WHERE rn = 1),
ck AS (
  SELECT *
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY ingested_at, source_file, line_no) AS rn
        FROM customers)
  WHERE rn = 1),
cc AS (
  SELECT customer_id, customer_name, customer_type,
         CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(regexp_replace(city, '^[\t\n\x0B\f\r\p{Z}\x{85}]+|[\t\n\x0B\f\r\p{Z}\x{85}]+$', '', 'g'),
                              '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END),
           '') END AS city,
         state, CAST(signup_date AS DATE) AS signup_date,
         CAST(trunc(coalesce(CASE WHEN credit_terms_days IS NULL AND customer_type = 'Wholesale'
                                  THEN (SELECT median(credit_terms_days) FROM ck
                                        WHERE customer_type = 'Wholesale')
                                  ELSE credit_terms_days END, 0)) AS INTEGER) AS credit_terms_days
  FROM ck),
pr AS (
  SELECT product_id, product_name, category, size, thickness,
         CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost,
         CAST(retail_price AS DECIMAL(10,2)) AS retail_price,
         CAST(wholesale_price AS DECIMAL(10,2)) AS wholesale_price
  FROM products),
live AS (SELECT * FROM co WHERE order_status <> 'Cancelled'),
-- Live lines of known products with their unrounded profit.
lp AS (
  SELECT l.*, o.customer_id, o.employee_id, o.order_date, o.order_status, o.payment_method,
         p.product_name, p.category, p.unit_cost,
         (l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct) AS profit
  FROM live o JOIN cl l ON l.order_id = o.order_id JOIN pr p ON p.product_id = l.product_id),
-- The analysis fact: every clean line of a not-cancelled order, left joins.
sf AS (
  SELECT l.*, o.order_date, o.order_status, c.customer_type, p.product_name, p.category,
         e.region, strftime(o.order_date, '%Y-%m') AS order_month,
         round((l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct), 2) AS profit
  FROM cl l LEFT JOIN co o ON o.order_id = l.order_id
  LEFT JOIN cc c ON c.customer_id = o.customer_id
  LEFT JOIN pr p ON p.product_id = l.product_id
  LEFT JOIN employees e ON e.employee_id = o.employee_id
  WHERE o.order_status IS DISTINCT FROM 'Cancelled')
