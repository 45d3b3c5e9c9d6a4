SELECT region, CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue
FROM sf WHERE region IS NOT NULL GROUP BY 1 ORDER BY sum(line_total) DESC, 1
