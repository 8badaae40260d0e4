-- Delivered revenue per month against the previous delivered month.
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(20, 2)) AS revenue
  FROM shop_orders WHERE status = 'delivered' GROUP BY 1
), l AS (
  SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev_month FROM m
), c AS (
  SELECT month, revenue, prev_month, CAST(revenue - prev_month AS DECIMAL(21, 2)) AS absolute_change,
         CAST(revenue * 100 AS HUGEINT) - CAST(prev_month * 100 AS HUGEINT) AS n,
         CAST(prev_month * 100 AS HUGEINT) AS d
  FROM l
)
SELECT month, revenue, prev_month, absolute_change,
       CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 1000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1))
       END AS pct_change
FROM c
ORDER BY month
