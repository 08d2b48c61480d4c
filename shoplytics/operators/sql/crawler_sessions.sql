SELECT p.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS pageviews,
       MIN(p.created_at) AS first_seen, MAX(p.created_at) AS last_seen,
       COUNT(DISTINCT p.pageview_url) AS distinct_urls,
       p.website_session_id IN (SELECT website_session_id FROM website_sessions) AS in_sessions
FROM website_pageviews p
GROUP BY p.website_session_id
HAVING COUNT(DISTINCT p.website_pageview_id) >= 500
