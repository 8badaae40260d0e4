-- Customers with sessions: delivered orders, spend multiplied by sessions, conversion label.
WITH s AS (SELECT customer_id, COUNT(*) AS total_sessions FROM user_sessions GROUP BY customer_id),
o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, SUM(total_amount) AS amt
      FROM shop_orders WHERE status = 'delivered' GROUP BY customer_id)
SELECT c.customer_id, c.name, c.city, s.total_sessions, COALESCE(o.n, 0) AS total_orders,
       CAST(COALESCE(o.amt, 0) * s.total_sessions AS DECIMAL(22, 2)) AS total_spent,
       CASE WHEN COALESCE(o.n, 0) > 0 THEN 'Converted' ELSE 'Not Converted' END AS customer_status
FROM s JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN o ON o.customer_id = s.customer_id
ORDER BY s.total_sessions DESC, c.customer_id
