-- Customers matched with session owners; orphaned sessions and idle customers labelled.
WITH s AS (SELECT customer_id, COUNT(*) AS n FROM user_sessions GROUP BY customer_id)
SELECT c.customer_id AS customer_table_id, c.name, s.customer_id AS session_table_cust_id,
       COALESCE(s.n, 0) AS session_count,
       CASE WHEN c.customer_id IS NULL THEN 'Orphaned session'
            WHEN COALESCE(s.n, 0) = 0 THEN 'Customer with no sessions'
            ELSE 'Matched' END AS audit_status
FROM customers c FULL OUTER JOIN s ON c.customer_id = s.customer_id
ORDER BY audit_status, c.name, customer_table_id, session_table_cust_id
