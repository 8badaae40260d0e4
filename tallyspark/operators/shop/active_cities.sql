-- Cities with more than two orders from known customers.
SELECT c.city, COUNT(DISTINCT o.customer_id) AS customers, COUNT(*) AS total_orders
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.city
HAVING COUNT(*) > 2
ORDER BY total_orders DESC, c.city
