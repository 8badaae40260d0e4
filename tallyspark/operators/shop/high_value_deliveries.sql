-- Delivered orders since 2025-01-01 above 10000, largest first.
SELECT order_id, customer_id, total_amount, order_date
FROM shop_orders
WHERE status = 'delivered' AND order_date >= DATE '2025-01-01' AND total_amount > 10000
ORDER BY total_amount DESC, order_id
