WITH h AS (
  SELECT CAST(created_at AS DATE) AS dt, CAST(isodow(created_at) - 1 AS INTEGER) AS wk,
         CAST(hour(created_at) AS INTEGER) AS hr, COUNT(DISTINCT website_session_id) AS n
  FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-09-15 00:00:00' AND created_at <= TIMESTAMP '2012-11-15 00:00:00'
  GROUP BY 1, 2, 3
)
SELECT hr,
  CAST((2 * SUM(n) FILTER (WHERE wk = 0) + COUNT(*) FILTER (WHERE wk = 0)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 0), 0) AS BIGINT) AS monday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 1) + COUNT(*) FILTER (WHERE wk = 1)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 1), 0) AS BIGINT) AS tuesday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 2) + COUNT(*) FILTER (WHERE wk = 2)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 2), 0) AS BIGINT) AS wednesday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 3) + COUNT(*) FILTER (WHERE wk = 3)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 3), 0) AS BIGINT) AS thursday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 4) + COUNT(*) FILTER (WHERE wk = 4)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 4), 0) AS BIGINT) AS friday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 5) + COUNT(*) FILTER (WHERE wk = 5)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 5), 0) AS BIGINT) AS saturday,
  CAST((2 * SUM(n) FILTER (WHERE wk = 6) + COUNT(*) FILTER (WHERE wk = 6)) // NULLIF(2 * COUNT(*) FILTER (WHERE wk = 6), 0) AS BIGINT) AS sunday
FROM h
GROUP BY hr
ORDER BY hr
