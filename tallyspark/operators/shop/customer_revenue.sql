-- Every customer with order count and amount, zeros kept.
SELECT c.customer_id, c.name, c.city, COUNT(o.order_id) AS total_orders,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20, 2)) AS total_spent
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.city
ORDER BY total_spent DESC, c.customer_id
