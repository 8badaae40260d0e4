-- Orders of known customers with name and city, newest first.
SELECT o.order_id, c.name AS customer_name, c.city, o.order_date, COALESCE(o.status, 'pending') AS status, o.total_amount
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id
