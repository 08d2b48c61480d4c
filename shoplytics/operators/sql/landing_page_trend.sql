WITH s AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-06-01 00:00:00' AND created_at <= TIMESTAMP '2012-08-31 00:00:00'
    AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), counts AS (
  SELECT p.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS n
  FROM website_pageviews p JOIN s USING (website_session_id) GROUP BY 1
), exposures AS (
  SELECT p.website_session_id, p.pageview_url, p.created_at
  FROM website_pageviews p JOIN s USING (website_session_id)
  WHERE p.pageview_url IN ('/home', '/lander-1')
), g AS (
  SELECT MIN(CAST(e.created_at AS DATE)) AS week_start,
         COUNT(DISTINCT e.website_session_id) AS exposed,
         COUNT(DISTINCT CASE WHEN c.n = 1 THEN e.website_session_id END) AS bounced,
         COUNT(DISTINCT CASE WHEN e.pageview_url = '/home' THEN e.website_session_id END) AS home_sessions,
         COUNT(DISTINCT CASE WHEN e.pageview_url = '/lander-1' THEN e.website_session_id END) AS lander_sessions
  FROM exposures e JOIN counts c USING (website_session_id)
  GROUP BY CAST(strftime(e.created_at, '%U') AS INTEGER)
)
SELECT week_start, ((2 * bounced * 10000 + exposed) // (2 * exposed)) / 10000.0 AS bounce_rate,
       home_sessions, lander_sessions
FROM g
