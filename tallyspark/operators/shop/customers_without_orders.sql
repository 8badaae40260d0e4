-- Customers with no order at all.
SELECT customer_id, name, email, city, signup_date
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
ORDER BY signup_date, customer_id
