-- Per customer with sessions: sessions, pages, mean duration and delivered orders per 100 sessions.
WITH s AS (
  SELECT customer_id, COUNT(*) AS total_sessions, SUM(COALESCE(pages_viewed, 1)) AS total_pages,
         SUM(duration_mins) AS dur
  FROM user_sessions GROUP BY customer_id
), o AS (
  SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS amt
  FROM shop_orders WHERE status = 'delivered' GROUP BY customer_id
), j AS (
  SELECT c.customer_id, c.name, c.city, s.total_sessions, CAST(s.total_pages AS BIGINT) AS total_pages, s.dur,
         COALESCE(o.n, 0) AS total_orders, CAST(COALESCE(o.amt, 0) AS DECIMAL(20, 2)) AS total_spent
  FROM s JOIN customers c ON c.customer_id = s.customer_id
  LEFT JOIN o ON o.customer_id = s.customer_id
)
SELECT customer_id, name, city, total_sessions, total_pages,
       CAST(CAST(sign(dur) * ((2 * abs(CAST(dur * 100 AS HUGEINT)) + total_sessions) // (2 * total_sessions)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_duration,
       total_orders, total_spent,
       CAST(CAST((2 * CAST(total_orders AS HUGEINT) * 1000 + total_sessions) // (2 * total_sessions) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) AS orders_per_100_sessions
FROM j
ORDER BY total_sessions DESC, orders_per_100_sessions, customer_id
