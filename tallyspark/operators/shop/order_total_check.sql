-- Stated order totals against the sums of their lines.
WITH lines AS (
  SELECT order_id, COUNT(*) AS line_count, SUM(quantity * unit_price) AS lines_total
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)
SELECT COALESCE(o.order_id, l.order_id) AS order_id, o.total_amount, COALESCE(l.line_count, 0) AS line_count,
       COALESCE(l.lines_total, 0) AS lines_total, o.total_amount - COALESCE(l.lines_total, 0) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no order' WHEN l.order_id IS NULL THEN 'no lines'
            WHEN o.total_amount = l.lines_total THEN 'equal' ELSE 'different' END AS verdict
FROM shop_orders o FULL JOIN lines l ON o.order_id = l.order_id
