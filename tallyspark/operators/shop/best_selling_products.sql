-- Five products with the most units sold.
WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.product_name, p.category, p.price,
       CAST(SUM(i.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(22, 2)) AS total_revenue
FROM items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name, p.category, p.price
ORDER BY units_sold DESC, p.product_id
LIMIT 5
