-- Orders per exact status text, NULL read as 'pending'.
SELECT COALESCE(status, 'pending') AS status, COUNT(*) AS order_count
FROM shop_orders
GROUP BY 1
ORDER BY 1
