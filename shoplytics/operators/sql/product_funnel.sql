WITH seen AS (
  SELECT website_session_id, pageview_url AS product_page, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews
  WHERE pageview_url IN ('/the-woolly-walrus', '/the-cuddle-fox', '/the-sleepy-koala', '/the-pocket-hedgehog')
    AND created_at >= TIMESTAMP '2013-01-06 00:00:00' AND created_at < TIMESTAMP '2013-04-10 00:00:00'
  GROUP BY 1, 2
), g AS (
  SELECT s.product_page, COUNT(DISTINCT s.website_session_id) AS sessions,
    COUNT(DISTINCT CASE WHEN p.pageview_url = '/cart' THEN s.website_session_id END) AS to_cart,
    COUNT(DISTINCT CASE WHEN p.pageview_url = '/shipping' THEN s.website_session_id END) AS to_shipping,
    COUNT(DISTINCT CASE WHEN p.pageview_url IN ('/billing', '/billing-2') THEN s.website_session_id END) AS to_billing,
    COUNT(DISTINCT CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN s.website_session_id END) AS to_thankyou
  FROM seen s LEFT JOIN website_pageviews p
    ON p.website_session_id = s.website_session_id AND p.website_pageview_id > s.first_pv
  GROUP BY 1
)
SELECT product_page, sessions, to_cart, to_shipping, to_billing, to_thankyou,
  ((2 * to_cart * 10000 + sessions) // NULLIF(2 * sessions, 0)) / 10000.0 AS cart_rate,
  ((2 * to_shipping * 10000 + to_cart) // NULLIF(2 * to_cart, 0)) / 10000.0 AS shipping_rate,
  ((2 * to_billing * 10000 + to_shipping) // NULLIF(2 * to_shipping, 0)) / 10000.0 AS billing_rate,
  ((2 * to_thankyou * 10000 + to_billing) // NULLIF(2 * to_billing, 0)) / 10000.0 AS thankyou_rate
FROM g
