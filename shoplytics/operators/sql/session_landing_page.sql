WITH f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_pv FROM website_pageviews GROUP BY 1)
SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
FROM f JOIN website_pageviews p ON p.website_pageview_id = f.first_pv
