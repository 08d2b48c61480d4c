WITH g AS (
  SELECT s.device_type,
         COUNT(DISTINCT s.website_session_id) AS n,
         COUNT(DISTINCT o.order_id) AS x
  FROM website_sessions s
  LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-04-14 00:00:00'
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  GROUP BY 1
)
SELECT device_type, n AS session, x AS orders,
       CASE WHEN n = 0 THEN NULL ELSE ((2 * x * 10000 + n) // (2 * n)) / 10000.0 END AS session_to_order_cvr
FROM g
