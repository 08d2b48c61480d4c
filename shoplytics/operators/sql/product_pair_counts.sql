WITH i AS (SELECT * FROM order_items WHERE created_at >= TIMESTAMP '2014-12-05 00:00:00'),
p AS (SELECT order_id, MAX(product_id) AS primary_product_id FROM i WHERE is_primary_item = 1 GROUP BY 1)
SELECT p.primary_product_id, COUNT(DISTINCT p.order_id) AS orders,
       COUNT(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 1 THEN p.order_id END) AS x1,
       COUNT(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 2 THEN p.order_id END) AS x2,
       COUNT(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 3 THEN p.order_id END) AS x3,
       COUNT(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 4 THEN p.order_id END) AS x4
FROM p JOIN i ON i.order_id = p.order_id
GROUP BY 1
