-- Customers bucketed by delivered spend, with revenue share per tier.
WITH spend AS (
  SELECT c.customer_id, COALESCE(SUM(o.total_amount), 0) AS spend
  FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'delivered'
  GROUP BY c.customer_id
), t AS (
  SELECT CASE WHEN spend > 30000 THEN 'VIP' WHEN spend > 10000 THEN 'High Value'
              WHEN spend > 0 THEN 'Active' ELSE 'Never Purchased' END AS tier,
         COUNT(*) AS num_customers, CAST(SUM(spend) AS DECIMAL(20, 2)) AS tier_revenue
  FROM spend GROUP BY 1
), s AS (
  SELECT *, CAST(tier_revenue * 100 AS HUGEINT) AS n, CAST(SUM(tier_revenue) OVER () * 100 AS HUGEINT) AS d FROM t
)
SELECT tier, num_customers, tier_revenue,
       CASE WHEN d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 1000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1))
       END AS revenue_share_pct
FROM s
ORDER BY tier_revenue DESC, tier
