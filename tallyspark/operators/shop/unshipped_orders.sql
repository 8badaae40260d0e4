-- Orders without a shipped date, oldest first.
SELECT order_id, customer_id, order_date, COALESCE(status, 'pending') AS status, total_amount
FROM shop_orders
WHERE shipped_date IS NULL
ORDER BY order_date, order_id
