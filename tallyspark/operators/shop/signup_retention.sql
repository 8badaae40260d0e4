-- Customers of each signup month with delivered orders, by months since signup.
WITH cohorts AS (SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(*) AS n FROM customers GROUP BY 1),
active AS (
  SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
         date_diff('month', date_trunc('month', c.signup_date), date_trunc('month', o.order_date)) AS months_since,
         COUNT(DISTINCT c.customer_id) AS active_customers, SUM(o.total_amount) AS revenue
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'delivered'
  GROUP BY 1, 2
)
SELECT a.cohort_month, CAST(months_since AS INTEGER) AS months_since, n AS cohort_customers, active_customers,
       active_customers / n AS retention, revenue
FROM active a JOIN cohorts USING (cohort_month)
