-- Products on no order line.
SELECT product_id, product_name, category, price, COALESCE(stock_qty, 0) AS stock_qty
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
ORDER BY category, product_id
