WITH o AS (
  SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM shop_orders
  WHERE created_at < TIMESTAMP '2013-04-01 00:00:00'
)
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mon,
       COUNT(DISTINCT order_id) AS num_of_sales,
       CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS revenue,
       CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23, 2)) AS total_margin
FROM o GROUP BY 1, 2
