-- Customers with a case-sensitive '%@gmail.com' email, by name.
SELECT customer_id, name, email, city
FROM customers
WHERE email LIKE '%@gmail.com'
ORDER BY name, customer_id
