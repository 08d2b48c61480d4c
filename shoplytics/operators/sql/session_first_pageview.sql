SELECT website_session_id, MIN(website_pageview_id) AS first_pvid
FROM website_pageviews GROUP BY 1
