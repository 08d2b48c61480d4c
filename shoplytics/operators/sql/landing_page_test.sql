WITH s AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-06-19 00:00:00' AND created_at <= TIMESTAMP '2012-07-28 00:00:00'
    AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), counts AS (
  SELECT p.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS n
  FROM website_pageviews p JOIN s USING (website_session_id) GROUP BY 1
), exposed AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url AS landing_page
  FROM website_pageviews p JOIN s USING (website_session_id)
  WHERE p.pageview_url IN ('/home', '/lander-1')
), g AS (
  SELECT e.landing_page, COUNT(DISTINCT e.website_session_id) AS total_session,
         COUNT(DISTINCT CASE WHEN c.n = 1 THEN e.website_session_id END) AS bounced_session
  FROM exposed e JOIN counts c USING (website_session_id) GROUP BY 1
)
SELECT landing_page, total_session, bounced_session,
       ((2 * bounced_session * 10000 + total_session) // (2 * total_session)) / 10000.0 AS bounce_rate
FROM g
