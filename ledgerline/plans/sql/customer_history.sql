WITH r AS (
  -- City spellings are taken from the clean form of each landed row.
  SELECT c.customer_id, c.ingested_at, c.customer_name, c.customer_type, c.state,
         CASE WHEN c.city IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(regexp_replace(c.city, '^[\t\n\x0B\f\r\p{Z}\x{85}]+|[\t\n\x0B\f\r\p{Z}\x{85}]+$', '', 'g'),
                              '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS city,
         CAST(c.signup_date AS DATE) AS signup_date, CAST(trunc(c.credit_terms_days) AS INTEGER) AS credit_terms_days
  FROM customers c
  WHERE NOT EXISTS (SELECT 1 FROM customers later
                    WHERE later.customer_id = c.customer_id AND later.ingested_at = c.ingested_at
                      AND (later.source_file, later.line_no) > (c.source_file, c.line_no))),
d AS (SELECT DISTINCT * FROM r),
v AS (
  SELECT d.*, lag(d) OVER w IS NULL OR lag((customer_name, customer_type, city, state, signup_date, credit_terms_days)) OVER w
              IS DISTINCT FROM (customer_name, customer_type, city, state, signup_date, credit_terms_days) AS opens
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, customer_type, city, state, signup_date,
       credit_terms_days, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM v WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
