SELECT l.order_item_id, l.order_id, c.customer_id, c.customer_type, l.product_id, l.quantity, l.unit_price, x.list_price,
       CASE WHEN l.unit_price = x.other_price THEN 'other tier' ELSE 'off list' END AS reason,
       CAST(round((l.unit_price - x.list_price) * l.quantity * (1 - l.discount_pct), 2) AS DECIMAL(38,2)) AS difference
FROM cl l JOIN live o ON o.order_id = l.order_id JOIN cc c ON c.customer_id = o.customer_id
JOIN pr p ON p.product_id = l.product_id,
LATERAL (SELECT CASE WHEN c.customer_type = 'Wholesale' THEN p.wholesale_price ELSE p.retail_price END AS list_price,
                CASE WHEN c.customer_type = 'Wholesale' THEN p.retail_price ELSE p.wholesale_price END AS other_price) x
WHERE l.unit_price <> x.list_price
