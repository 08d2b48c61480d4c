WITH pv AS (
  SELECT * FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
), firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv FROM pv GROUP BY 1
), landing AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN pv p ON p.website_pageview_id = f.first_pv
)
SELECT landing_page, COUNT(DISTINCT website_session_id) AS session_hitting_this_landing_page
FROM landing GROUP BY 1
