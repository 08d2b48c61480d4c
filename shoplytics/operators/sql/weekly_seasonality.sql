WITH g AS (
  SELECT MIN(CAST(s.created_at AS DATE)) AS week_start_date,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2013-01-01 00:00:00'
  GROUP BY CAST(strftime(s.created_at, '%U') AS INTEGER)
)
SELECT week_start_date, sessions, orders, ((2 * orders * 10000 + sessions) // (2 * sessions)) / 100.0 AS cvr
FROM g
