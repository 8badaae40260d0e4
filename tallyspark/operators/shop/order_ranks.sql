-- Global rank and dense rank by amount; first 15 rows by (amount desc, order_id).
SELECT order_id, customer_id, total_amount,
       CAST(RANK() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rank,
       CAST(DENSE_RANK() OVER (ORDER BY total_amount DESC) AS INTEGER) AS dense_rank
FROM shop_orders
ORDER BY total_amount DESC, order_id
LIMIT 15
