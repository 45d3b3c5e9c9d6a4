SELECT count(DISTINCT o.order_id) AS total_orders,
       CAST(round(sum(l.line_total), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST({{ratio: sum(l.line_total) ;; count(DISTINCT o.order_id) ;; 2 ;; 1}} AS DECIMAL(38,2))
         AS avg_order_value,
       CAST(round(sum((l.unit_price - p.unit_cost) * l.quantity * (1 - l.discount_pct)), 2)
            AS DECIMAL(38,2)) AS total_profit
FROM live o JOIN cl l ON l.order_id = o.order_id JOIN pr p ON p.product_id = l.product_id
