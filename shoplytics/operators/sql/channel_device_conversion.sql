WITH g AS (
  SELECT s.device_type, s.utm_source,
         COUNT(DISTINCT s.website_session_id) AS total_session,
         COUNT(DISTINCT o.order_id) AS total_order
  FROM website_sessions s
  LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at >= TIMESTAMP '2012-08-22 00:00:00' AND s.created_at <= TIMESTAMP '2012-09-18 00:00:00'
    AND s.utm_source IN ('gsearch', 'bsearch') AND s.utm_campaign = 'nonbrand'
  GROUP BY 1, 2
)
SELECT device_type, utm_source, total_session, total_order,
       ((2 * total_order * 10000 + total_session) // (2 * total_session)) / 100.0 AS percentage_cvr
FROM g
