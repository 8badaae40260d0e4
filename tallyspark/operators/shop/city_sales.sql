-- Per customer city: ordering customers, orders, revenue and exact half-up average order value.
WITH g AS (
  SELECT c.city, COUNT(DISTINCT o.customer_id) AS num_customers, COUNT(DISTINCT o.order_id) AS num_orders,
         CAST(SUM(o.total_amount) AS DECIMAL(20, 2)) AS total_revenue
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY c.city
)
SELECT city, num_customers, num_orders, total_revenue,
       CAST(CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + num_orders) // (2 * num_orders)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_order_value
FROM g
ORDER BY total_revenue DESC, city
