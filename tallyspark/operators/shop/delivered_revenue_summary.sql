-- Count, revenue, exact half-up average and largest delivered order.
WITH d AS (
  SELECT COUNT(*) AS total_orders,
         CAST(SUM(total_amount) AS DECIMAL(20, 2)) AS total_revenue,
         MAX(total_amount) AS largest_order
  FROM shop_orders WHERE status = 'delivered'
)
SELECT total_orders, total_revenue,
       CASE WHEN total_orders = 0 THEN NULL ELSE
         CAST(CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2))
       END AS avg_order_value,
       largest_order
FROM d
