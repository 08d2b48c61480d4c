WITH g AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mon,
         COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS gross
  FROM (SELECT DISTINCT order_id, created_at, price_usd FROM shop_orders) GROUP BY 1, 2
), r AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mon,
         COUNT(DISTINCT order_item_refund_id) AS refunds, SUM(refund_amount_usd) AS ref
  FROM order_item_refunds GROUP BY 1, 2
)
SELECT COALESCE(g.yr, r.yr) AS yr, COALESCE(g.mon, r.mon) AS mon,
       COALESCE(g.orders, 0) AS orders, CAST(COALESCE(g.gross, 0) AS DECIMAL(22, 2)) AS gross_usd,
       COALESCE(r.refunds, 0) AS refunds, CAST(COALESCE(r.ref, 0) AS DECIMAL(22, 2)) AS refunds_usd,
       CAST(COALESCE(g.gross, 0) - COALESCE(r.ref, 0) AS DECIMAL(23, 2)) AS net_usd
FROM g FULL JOIN r ON g.yr = r.yr AND g.mon = r.mon
