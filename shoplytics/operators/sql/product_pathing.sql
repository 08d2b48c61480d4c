WITH a AS (
  SELECT CASE WHEN created_at < TIMESTAMP '2013-01-06 00:00:00' THEN 'A.Pre_product_2' ELSE 'B.Post_product_2' END AS time_period,
         website_session_id, MIN(website_pageview_id) AS anchor
  FROM website_pageviews
  WHERE pageview_url = '/products'
    AND created_at > TIMESTAMP '2012-10-06 00:00:00' AND created_at < TIMESTAMP '2013-04-06 00:00:00'
  GROUP BY 1, 2
), n AS (
  SELECT a.time_period, a.website_session_id, MIN(p.website_pageview_id) AS nxt
  FROM a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor
  GROUP BY 1, 2
), u AS (
  SELECT DISTINCT n.time_period, n.website_session_id, n.nxt, p.pageview_url AS url
  FROM n LEFT JOIN website_pageviews p ON p.website_pageview_id = n.nxt
), g AS (
  SELECT time_period, COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE nxt IS NOT NULL AND url IS NOT NULL) AS w_next_page,
         COUNT(*) FILTER (WHERE url = '/the-woolly-walrus') AS to_product_1,
         COUNT(*) FILTER (WHERE url = '/the-cuddle-fox') AS to_product_2
  FROM u GROUP BY 1
)
SELECT time_period, sessions, w_next_page,
       to_product_1, ((2 * to_product_1 * 10000 + sessions) // (2 * sessions)) / 10000.0 AS pct_to_product_1,
       to_product_2, ((2 * to_product_2 * 10000 + sessions) // (2 * sessions)) / 10000.0 AS pct_to_product_2
FROM g
