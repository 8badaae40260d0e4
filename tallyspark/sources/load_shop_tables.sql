-- Shop orders with the declared status default.
SELECT order_id, customer_id, order_date, COALESCE(status, 'pending') AS status, total_amount, shipped_date
FROM shop_orders
