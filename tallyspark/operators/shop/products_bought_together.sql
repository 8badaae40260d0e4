-- Distinct orders with both products, for every two products that share one.
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_items),
orders AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(oa.n) AS orders_a, any_value(ob.n) AS orders_b
FROM lines a
JOIN lines b ON b.order_id = a.order_id AND b.product_id > a.product_id
JOIN orders oa ON oa.product_id = a.product_id
JOIN orders ob ON ob.product_id = b.product_id
GROUP BY a.product_id, b.product_id
