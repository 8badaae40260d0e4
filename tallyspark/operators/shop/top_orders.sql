-- The ten largest orders; smaller order_id first on ties.
SELECT order_id, customer_id, total_amount, COALESCE(status, 'pending') AS status
FROM shop_orders
ORDER BY total_amount DESC, order_id
LIMIT 10
