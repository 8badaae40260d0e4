-- Customers with a '%@gmail.com' email in any letter case.
SELECT customer_id, name, email, city FROM customers WHERE lower(email) LIKE '%@gmail.com'
