-- Per customer: delivered lines since 2025-01-01, distinct products, items and spend.
WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT c.customer_id, c.name AS customer, c.city,
       COUNT(DISTINCT i.product_id) AS distinct_products_bought,
       CAST(SUM(i.quantity) AS BIGINT) AS total_items,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(22, 2)) AS total_spent
FROM items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = i.product_id
WHERE o.status = 'delivered' AND o.order_date >= DATE '2025-01-01'
GROUP BY c.customer_id, c.name, c.city
ORDER BY total_spent DESC, c.customer_id
