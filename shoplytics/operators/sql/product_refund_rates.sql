WITH i AS (
  SELECT i.order_item_id, i.created_at, i.product_id,
         EXISTS (SELECT 1 FROM order_item_refunds r WHERE r.order_item_id = i.order_item_id) AS refunded
  FROM order_items i
  WHERE i.created_at < TIMESTAMP '2014-10-15 00:00:00'
), g AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
         COUNT(DISTINCT CASE WHEN product_id = 1 THEN order_item_id END) AS p1,
         COUNT(DISTINCT CASE WHEN product_id = 1 AND refunded THEN order_item_id END) AS r1,
         COUNT(DISTINCT CASE WHEN product_id = 2 THEN order_item_id END) AS p2,
         COUNT(DISTINCT CASE WHEN product_id = 2 AND refunded THEN order_item_id END) AS r2
  FROM i GROUP BY 1, 2
)
SELECT yr, mo, p1 AS p1_orders, ((2 * r1 * 10000 + p1) // NULLIF(2 * p1, 0)) / 10000.0 AS p1_refund_rate,
       p2 AS p2_orders, ((2 * r2 * 10000 + p2) // NULLIF(2 * p2, 0)) / 10000.0 AS p2_refund_rate
FROM g
