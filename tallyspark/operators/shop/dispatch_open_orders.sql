-- Open orders with the units that stock on hand covers, oldest orders first.
WITH open_orders AS (
    SELECT order_id, customer_id, order_date FROM shop_orders
    WHERE shipped_date IS NULL AND coalesce(status, 'pending') IN ('pending', 'processing')
), lines AS (
    SELECT i.order_id, o.order_date, i.item_id, i.product_id, greatest(i.quantity, 0) AS ordered,
           greatest(coalesce(p.stock_qty, 0), 0) AS stock
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN open_orders o USING (order_id)
    LEFT JOIN products p USING (product_id)
), served AS (
    SELECT order_id, ordered, stock, sum(ordered) OVER (
        PARTITION BY product_id ORDER BY order_date, order_id, item_id ROWS UNBOUNDED PRECEDING) - ordered AS before
    FROM lines
), units AS (
    SELECT order_id, sum(ordered) AS ordered, sum(greatest(least(ordered, stock - before), 0)) AS reserved
    FROM served GROUP BY order_id
)
SELECT order_id, customer_id, order_date, coalesce(ordered, 0)::BIGINT AS units_ordered,
       coalesce(reserved, 0)::BIGINT AS units_reserved,
       CASE WHEN coalesce(ordered, 0) = 0 THEN 'nothing ordered' WHEN reserved = ordered THEN 'complete'
            WHEN reserved = 0 THEN 'none' ELSE 'partial' END AS verdict
FROM open_orders LEFT JOIN units USING (order_id)
