-- Top five unshipped orders since 2025-01-01 with a three-level priority.
SELECT order_id, customer_id, order_date, COALESCE(status, 'pending') AS status, total_amount,
       CASE WHEN total_amount > 20000 THEN 'CRITICAL'
            WHEN total_amount BETWEEN 5000 AND 20000 THEN 'URGENT'
            ELSE 'NORMAL' END AS priority
FROM shop_orders
WHERE shipped_date IS NULL AND order_date >= DATE '2025-01-01'
ORDER BY total_amount DESC, order_id
LIMIT 5
