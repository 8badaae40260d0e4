-- All customers, newest signup first.
SELECT customer_id, name, city, signup_date
FROM customers
ORDER BY signup_date DESC, customer_id
