-- Line revenue and units per product category and order month.
WITH items AS (SELECT DISTINCT * FROM order_items)
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(22, 2)) AS revenue
FROM items i JOIN products p ON p.product_id = i.product_id JOIN shop_orders o ON o.order_id = i.order_id
GROUP BY 1, 2
ORDER BY 1, 2
