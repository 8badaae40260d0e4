-- Distinct orders and line revenue per product category.
WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT p.category, COUNT(DISTINCT i.order_id) AS orders_containing,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(22, 2)) AS category_revenue
FROM items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.category
ORDER BY category_revenue DESC, p.category
