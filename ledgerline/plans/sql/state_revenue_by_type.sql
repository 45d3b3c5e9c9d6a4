SELECT c.state,
       CAST(round(coalesce(sum(l.line_total) FILTER (WHERE c.customer_type = 'Wholesale'), 0), 2)
            AS DECIMAL(38,2)) AS wholesale_revenue,
       CAST(round(coalesce(sum(l.line_total) FILTER (WHERE c.customer_type = 'Retail'), 0), 2)
            AS DECIMAL(38,2)) AS retail_revenue,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS total_revenue
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN cc c ON c.customer_id = o.customer_id
GROUP BY 1 ORDER BY sum(l.line_total) DESC, 1 NULLS LAST
