-- with upstream_capacity_snapshot
-- with hub_growth_rates
-- Upstream load compounded by the hub's growth, and the upgrades it needs.
WITH RECURSIVE u AS (
    SELECT h.phub, s.cmts_host_name, s.cmts_md_if_index, s.mac_domain,
           s.total_us_capacity_mbps AS capacity, s.segments, 1 + g.up_grow_rate AS factor,
           0 AS month, s.current_us_util_mbps AS load, CAST(NULL AS DOUBLE) AS util, 0 AS t1, 0 AS t34,
           CAST(1 AS DOUBLE) AS adj
    FROM upstream_capacity_snapshot s
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map WHERE phub IS NOT NULL) h ON h.cmts_name = s.cmts_host_name
    LEFT JOIN hub_growth_rates g ON g.phub = h.phub
    UNION ALL
    SELECT phub, cmts_host_name, cmts_md_if_index, mac_domain, capacity, segments, factor,
           month + 1, load * factor, next_util,
           CASE WHEN next_util > 0.75 AND segments > 1 THEN 1 ELSE 0 END,
           CASE WHEN next_util > 0.75 AND segments = 1 THEN 1 ELSE 0 END,
           CASE WHEN next_util > 0.75 AND segments > 1 THEN adj * ((segments - 1) / segments)
                WHEN next_util > 0.75 AND segments = 1 THEN adj * 0.5
                ELSE adj END
    FROM (SELECT *, load / NULLIF(capacity, 0) * adj AS next_util FROM u WHERE month < 17)
)
SELECT phub, cmts_host_name, cmts_md_if_index, mac_domain, month, util AS util_prev_month, t1, t34, adj
FROM u
WHERE month > 0
