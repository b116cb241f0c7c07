-- with capacity_snapshot
-- Capacity, load and congested interfaces per hub (hosts under two hubs count in both).
WITH i AS (
    SELECT DISTINCT cmts_host_name, cmts_md_if_index, total_ds_capacity_mbps AS cap, current_md_util_mbps AS util
    FROM capacity_snapshot
),
h AS (SELECT DISTINCT cmts_name, phub FROM site_map)
SELECT h.phub, COUNT(*) AS interfaces, SUM(i.cap) AS capacity_mbps, SUM(i.util) AS util_mbps,
       COUNT(*) FILTER (WHERE i.util / NULLIF(i.cap, 0) > 0.75) AS over_threshold,
       SUM(i.util) / NULLIF(SUM(i.cap), 0) AS hub_util
FROM i LEFT JOIN h ON h.cmts_name = i.cmts_host_name
GROUP BY h.phub
