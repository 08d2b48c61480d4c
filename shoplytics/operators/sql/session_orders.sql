WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT website_session_id, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(SUM(cogs_usd) AS DECIMAL(22, 2)) AS cogs_usd,
       CAST(SUM(items_purchased) AS BIGINT) AS items,
       MIN(created_at) AS first_order_at
FROM o GROUP BY 1
