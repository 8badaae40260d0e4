-- Each customer's orders numbered from the largest amount down.
SELECT customer_id, order_id, order_date, total_amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY total_amount DESC, order_id) AS INTEGER) AS rank_within_customer
FROM shop_orders
ORDER BY customer_id, rank_within_customer
