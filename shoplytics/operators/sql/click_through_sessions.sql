WITH a AS (
  SELECT CASE WHEN created_at < TIMESTAMP '2013-09-25 00:00:00' THEN 'A_pre_cross_sell' ELSE 'B_post_cross_sell' END AS time_period,
         website_session_id, MIN(website_pageview_id) AS anchor
  FROM website_pageviews
  WHERE pageview_url = '/cart'
    AND created_at >= TIMESTAMP '2013-08-25 00:00:00' AND created_at <= TIMESTAMP '2013-10-25 00:00:00'
  GROUP BY 1, 2
)
SELECT a.time_period, a.website_session_id, MIN(p.website_pageview_id) AS pv_id_after_cart
FROM a JOIN website_pageviews p
  ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor
GROUP BY 1, 2
