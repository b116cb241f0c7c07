-- with _forecast_series
-- Upgrade counts per month under thresholds 0.65 to 0.85, and rows first upgraded in that month.
WITH RECURSIVE rows AS MATERIALIZED (
    SELECT DISTINCT rid, capacity_mbps, segments FROM _forecast_series
),
th AS (SELECT * FROM (VALUES (0.65), (0.70), (0.75), (0.80), (0.85)) t(threshold)),
u(rid, threshold, month, util, t1, t34, adj) AS (
    SELECT rid, CAST(threshold AS DOUBLE), 0, CAST(NULL AS DOUBLE), 0, 0, CAST(1.0 AS DOUBLE) FROM rows CROSS JOIN th
    UNION ALL
    SELECT z.rid, z.threshold, z.month, z.util,
           CASE WHEN z.util > z.threshold AND z.segments > 1 THEN 1 ELSE 0 END,
           CASE WHEN z.util > z.threshold AND z.segments = 1 THEN 1 ELSE 0 END,
           CASE WHEN z.util > z.threshold AND z.segments > 1 THEN z.adj * ((z.segments - 1) / z.segments)
                WHEN z.util > z.threshold AND z.segments = 1 THEN z.adj * 0.5
                ELSE z.adj END
    FROM (
        SELECT u.rid, u.threshold, u.month + 1 AS month, u.adj, w.segments,
               f.total_mbps / NULLIF(w.capacity_mbps, 0) * u.adj AS util
        FROM u
        JOIN rows w ON w.rid = u.rid
        JOIN _forecast_series f ON f.rid = u.rid AND f.month = u.month
        WHERE u.month < 17
    ) z
),
steps AS (SELECT * FROM u WHERE month >= 1),
firsts AS (
    SELECT rid, threshold, MIN(month) FILTER (WHERE t1 = 1 OR t34 = 1) AS first_month FROM steps GROUP BY 1, 2
)
SELECT s.threshold, CAST(s.month AS INTEGER) AS month,
       SUM(s.t1) AS t1_count, SUM(s.t34) AS t34_count,
       COUNT(*) FILTER (WHERE s.month = f.first_month) AS first_time_domains
FROM steps s JOIN firsts f ON f.rid = s.rid AND f.threshold = s.threshold
GROUP BY s.threshold, s.month
