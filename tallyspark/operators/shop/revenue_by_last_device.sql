-- Delivered revenue by the device of the customer's last session on or before the order date.
WITH credited AS (
  SELECT o.total_amount, o.order_date, s.session_date, s.device
  FROM shop_orders o
  LEFT JOIN user_sessions s ON s.customer_id = o.customer_id AND s.session_date <= o.order_date
  WHERE o.status = 'delivered'
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_date DESC NULLS LAST, s.session_id DESC) = 1
)
SELECT device, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       avg(date_diff('day', session_date, order_date)) AS avg_days
FROM credited
GROUP BY device
