WITH g AS (
  SELECT CAST(month(s.created_at) AS INTEGER) AS months,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2013-01-01 00:00:00'
  GROUP BY 1
)
SELECT months, sessions, orders, ((2 * orders * 10000 + sessions) // (2 * sessions)) / 100.0 AS cvr
FROM g
