-- One line per order line with customer, order and product details.
WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT i.item_id, c.name AS customer, o.order_id, o.order_date, COALESCE(o.status, 'pending') AS status,
       p.product_name, p.category, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21, 2)) AS line_total
FROM items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = i.product_id
ORDER BY o.order_id, p.category, i.item_id
