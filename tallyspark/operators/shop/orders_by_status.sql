-- Orders whose status (NULL read as 'pending') is exactly 'pending', newest first.
SELECT order_id, customer_id, total_amount, order_date
FROM shop_orders
WHERE COALESCE(status, 'pending') = 'pending'
ORDER BY order_date DESC, order_id
