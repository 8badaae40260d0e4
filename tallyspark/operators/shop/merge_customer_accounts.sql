-- Customers registered under one email as one account, with all their orders and sessions.
WITH named AS (
    SELECT customer_id, lower(trim(email, chr(32) || chr(9))) AS email FROM customers
), ids AS (
    SELECT customer_id, CASE WHEN email = '' THEN customer_id ELSE min(customer_id) OVER (PARTITION BY email) END AS kept_id
    FROM named
), bought AS (
    SELECT kept_id, count(*) AS orders, sum(total_amount) AS spent FROM shop_orders JOIN ids USING (customer_id) GROUP BY kept_id
), visits AS (
    SELECT kept_id, count(*) AS sessions FROM user_sessions JOIN ids USING (customer_id) GROUP BY kept_id
), accounts AS (
    SELECT kept_id, count(*) AS merged FROM ids GROUP BY kept_id
)
SELECT kept_id AS customer_id, merged, coalesce(orders, 0) AS orders, coalesce(sessions, 0) AS sessions,
       coalesce(spent, 0)::DECIMAL(22, 2) AS total_spent
FROM accounts LEFT JOIN bought USING (kept_id) LEFT JOIN visits USING (kept_id)
