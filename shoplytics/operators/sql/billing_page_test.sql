WITH t AS (
  SELECT MIN(website_pageview_id) AS first_pv FROM website_pageviews WHERE pageview_url = '/billing-2'
), exposures AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url AS billing_version
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.website_pageview_id >= (SELECT first_pv FROM t)
    AND p.pageview_url IN ('/billing', '/billing-2')
    AND s.created_at < TIMESTAMP '2012-11-10 00:00:00'
), g AS (
  SELECT e.billing_version, COUNT(DISTINCT e.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders
  FROM exposures e LEFT JOIN shop_orders o ON o.website_session_id = e.website_session_id
  GROUP BY 1
)
SELECT billing_version, sessions, orders,
       ((2 * orders * 10000 + sessions) // (2 * sessions)) / 10000.0 AS session_to_order_rate
FROM g
