WITH o AS (
  SELECT DISTINCT order_id, website_session_id, primary_product_id, price_usd FROM shop_orders
), g AS (
  SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mon,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders,
         CAST(ROUND(SUM(o.price_usd) * 100) AS BIGINT) AS cents,
         COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS product_one_order,
         COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS product_two_order
  FROM website_sessions s
  LEFT JOIN o ON o.website_session_id = s.website_session_id
  WHERE s.created_at > TIMESTAMP '2012-04-01 00:00:00' AND s.created_at < TIMESTAMP '2013-04-01 00:00:00'
  GROUP BY 1, 2
)
SELECT yr, mon, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * sessions)) / 10000.0 AS cnvr_rate,
       ((2 * cents * 10000 + sessions) // (2 * sessions)) / 1000000.0 AS revenue_per_session,
       product_one_order, product_two_order
FROM g
