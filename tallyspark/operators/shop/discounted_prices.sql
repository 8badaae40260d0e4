-- Every product with a 20% discount, each amount rounded to cents on its own.
SELECT product_id, product_name, category, price AS original_price,
       CAST(ROUND(price * (1 - 0.20), 2) AS DECIMAL(12, 2)) AS discounted_price,
       CAST(ROUND(price * 0.20, 2) AS DECIMAL(12, 2)) AS you_save
FROM products
ORDER BY price DESC, product_id
