-- Every declared-rule violation in the shop tables.
WITH v AS (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key, 'not_null:name' AS rule FROM customers WHERE name IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'not_null:email' FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'not_null:signup_date' FROM customers WHERE signup_date IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'length:name' FROM customers WHERE length(name) > 100
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'length:email' FROM customers WHERE length(email) > 150
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'length:city' FROM customers WHERE length(city) > 80
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'primary_key:customer_id' FROM customers GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'unique:email' FROM customers
            WHERE email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'length:product_name' FROM products WHERE length(product_name) > 150
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'length:category' FROM products WHERE length(category) > 60
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'check:price' FROM products WHERE price <= 0
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'primary_key:product_id' FROM products GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null:customer_id' FROM shop_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null:order_date' FROM shop_orders WHERE order_date IS NULL
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null:total_amount' FROM shop_orders WHERE total_amount IS NULL
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'length:status' FROM shop_orders WHERE length(status) > 30
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'primary_key:order_id' FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'foreign_key:customer_id' FROM shop_orders o
            WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'order_items', CAST(item_id AS VARCHAR), 'check:quantity' FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'order_items', CAST(item_id AS VARCHAR), 'primary_key:item_id' FROM order_items GROUP BY item_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'order_items', CAST(item_id AS VARCHAR), 'foreign_key:order_id' FROM order_items i
            WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'order_items', CAST(item_id AS VARCHAR), 'foreign_key:product_id' FROM order_items i
            WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  UNION ALL SELECT 'user_sessions', CAST(session_id AS VARCHAR), 'length:device' FROM user_sessions WHERE length(device) > 20
  UNION ALL SELECT 'user_sessions', CAST(session_id AS VARCHAR), 'primary_key:session_id' FROM user_sessions GROUP BY session_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'user_sessions', CAST(session_id AS VARCHAR), 'foreign_key:customer_id' FROM user_sessions s
            WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
)
SELECT DISTINCT table_name, key, rule FROM v
