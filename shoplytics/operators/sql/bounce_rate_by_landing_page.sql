WITH s AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at >= TIMESTAMP '2014-01-01 00:00:00' AND created_at <= TIMESTAMP '2014-02-01 00:00:00'
), firsts AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_pv,
         COUNT(DISTINCT p.website_pageview_id) AS n
  FROM website_pageviews p JOIN s ON s.website_session_id = p.website_session_id
  GROUP BY 1
), landing AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page, f.n
  FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_pv
), g AS (
  SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS bounced_session
  FROM landing GROUP BY 1
)
SELECT landing_page, sessions, bounced_session,
       ((2 * bounced_session * 10000 + sessions) // (2 * sessions)) / 10000.0 AS bounce_rate
FROM g
