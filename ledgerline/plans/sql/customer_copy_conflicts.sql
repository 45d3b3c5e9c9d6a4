WITH g AS (
  SELECT customer_id, count(*) AS copies,
         count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS n_city,
         count(DISTINCT credit_terms_days)
           + max(CASE WHEN credit_terms_days IS NULL THEN 1 ELSE 0 END) AS n_terms,
         count(DISTINCT customer_name)
           + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS n_name,
         count(DISTINCT customer_type)
           + max(CASE WHEN customer_type IS NULL THEN 1 ELSE 0 END) AS n_type,
         count(DISTINCT signup_date)
           + max(CASE WHEN signup_date IS NULL THEN 1 ELSE 0 END) AS n_signup,
         count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS n_state
  FROM customers GROUP BY 1 HAVING count(*) > 1),
d AS (
  SELECT customer_id, copies, list_filter([
           CASE WHEN n_city > 1 THEN 'city' END,
           CASE WHEN n_terms > 1 THEN 'credit_terms_days' END,
           CASE WHEN n_name > 1 THEN 'customer_name' END,
           CASE WHEN n_type > 1 THEN 'customer_type' END,
           CASE WHEN n_signup > 1 THEN 'signup_date' END,
           CASE WHEN n_state > 1 THEN 'state' END], lambda x: x IS NOT NULL) AS differing_columns
  FROM g)
SELECT customer_id, copies, differing_columns FROM d WHERE len(differing_columns) > 0
ORDER BY 1
