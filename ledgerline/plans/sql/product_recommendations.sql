WITH bought AS (SELECT DISTINCT o.customer_id, l.product_id
                FROM live o JOIN cl l ON l.order_id = o.order_id JOIN pr p ON p.product_id = l.product_id
                WHERE o.customer_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.product_id AS a, b.product_id AS b,
         (SELECT count(*) FROM bought x JOIN bought y ON y.customer_id = x.customer_id
          WHERE x.product_id = a.product_id AND y.product_id = b.product_id) AS together, a.n AS na, b.n AS nb
  FROM buyers a, buyers b WHERE a.product_id <> b.product_id),
scores AS (
  SELECT k.customer_id, p.product_id,
         round(sum(CAST(s.together / (s.na + s.nb - s.together) AS DECIMAL(18,17))), 6) AS score
  FROM (SELECT DISTINCT customer_id FROM bought) k, buyers p
  JOIN alike s ON s.b = p.product_id JOIN bought h ON h.product_id = s.a AND h.customer_id = k.customer_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = k.customer_id AND o.product_id = p.product_id)
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
           FROM scores WHERE score > 0)
SELECT customer_id, rank, product_id, CAST(score AS DOUBLE) AS score FROM ranked WHERE rank <= 5
