WITH o AS (
  SELECT DISTINCT order_id, website_session_id, price_usd, items_purchased FROM shop_orders
), g AS (
  SELECT CASE WHEN s.created_at < TIMESTAMP '2013-12-12 00:00:00' THEN 'A_pre_bear' ELSE 'B_post_bear' END AS time_period,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders,
         SUM(o.price_usd) AS rev,
         CAST(ROUND(SUM(o.price_usd) * 100) AS BIGINT) AS cents,
         CAST(SUM(o.items_purchased) AS BIGINT) AS items
  FROM website_sessions s
  LEFT JOIN o ON o.website_session_id = s.website_session_id
  WHERE s.created_at >= TIMESTAMP '2013-11-12 00:00:00' AND s.created_at <= TIMESTAMP '2014-01-12 00:00:00'
  GROUP BY 1
)
SELECT time_period, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * sessions)) / 10000.0 AS conv_rate,
       CAST(rev AS DECIMAL(22, 2)) AS total_revenue,
       items AS total_prod_sold,
       ((2 * cents * 10000 + orders) // NULLIF(2 * orders, 0)) / 1000000.0 AS av_order_value,
       ((2 * items * 10000 + orders) // NULLIF(2 * orders, 0)) / 10000.0 AS prod_per_order,
       ((2 * cents * 10000 + sessions) // (2 * sessions)) / 1000000.0 AS revenue_per_session
FROM g
