-- Products priced from 1000 to 5000 inclusive, cheapest first.
SELECT product_id, product_name, category, price
FROM products
WHERE price BETWEEN 1000 AND 5000
ORDER BY price, product_id
