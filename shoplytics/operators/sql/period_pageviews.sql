SELECT DISTINCT website_session_id, website_pageview_id, created_at,
       CASE WHEN created_at < TIMESTAMP '2013-09-25 00:00:00' THEN 'A_pre_cross_sell' ELSE 'B_post_cross_sell' END AS time_period
FROM website_pageviews
WHERE pageview_url = '/cart'
  AND created_at >= TIMESTAMP '2013-08-25 00:00:00' AND created_at <= TIMESTAMP '2013-10-25 00:00:00'
