WITH s AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
    AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), c AS (
  SELECT COUNT(DISTINCT s.website_session_id) AS n,
         COUNT(DISTINCT o.website_session_id) AS x
  FROM s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
)
SELECT n AS number_of_sessions, x AS number_of_orders,
       CASE WHEN n = 0 THEN NULL ELSE ((2 * x * 10000 + n) // (2 * n)) / 10000.0 END AS conversion_rate
FROM c
