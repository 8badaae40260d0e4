-- Products written without stock: every row with the default stock of 0.
SELECT product_id, product_name, category, price, 0 AS stock_qty FROM products
