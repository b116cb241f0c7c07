-- with _forecast_series
-- Upgrade decisions month by month: utilisation of the previous month after
-- earlier upgrades, T1 split with several segments, T3/4 halving with one.
WITH RECURSIVE rows AS MATERIALIZED (
    SELECT DISTINCT rid, phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain,
           capacity_mbps, segments
    FROM _forecast_series
),
u(rid, month, util, t1, t34, adj) AS (
    SELECT rid, 0, CAST(NULL AS DOUBLE), 0, 0, CAST(1.0 AS DOUBLE) FROM rows
    UNION ALL
    SELECT z.rid, z.month, z.util,
           CASE WHEN z.util > 0.75 AND z.segments > 1 THEN 1 ELSE 0 END,
           CASE WHEN z.util > 0.75 AND z.segments = 1 THEN 1 ELSE 0 END,
           CASE WHEN z.util > 0.75 AND z.segments > 1 THEN z.adj * ((z.segments - 1) / z.segments)
                WHEN z.util > 0.75 AND z.segments = 1 THEN z.adj * 0.5
                ELSE z.adj END
    FROM (
        SELECT u.rid, u.month + 1 AS month, u.adj, w.segments,
               f.total_mbps / NULLIF(w.capacity_mbps, 0) * u.adj AS util
        FROM u
        JOIN rows w ON w.rid = u.rid
        JOIN _forecast_series f ON f.rid = u.rid AND f.month = u.month
        WHERE u.month < 17
    ) z
)
SELECT w.rid, w.phub, w.cbu, w.eng_region, w.cmts_name, w.cmts_md_if_index, w.topo_mac_domain, w.mac_domain,
       CAST(u.month AS INTEGER) AS month, u.util AS util_prev_month, CAST(u.t1 AS INTEGER) AS t1,
       CAST(u.t34 AS INTEGER) AS t34, u.adj
FROM u JOIN rows w ON w.rid = u.rid
WHERE u.month >= 1
