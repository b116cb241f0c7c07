-- Upstream capacity and load per interface on the snapshot day, with the
-- forward segments of exactly that interface.
WITH cap AS (
    SELECT cmts_host_name, cmts_md_if_index,
           MAX(CASE WHEN is_md_lvl_flg = 'O' THEN us_throughput_bps_95 END) / 1e6 AS ofdma_p95_mbps,
           MAX(CASE WHEN is_md_lvl_flg = 'S' THEN us_throughput_bps_95 END) / 1e6 AS scqam_p95_mbps,
           SUM(capacity_bps) / 1e6 AS total_us_capacity_mbps
    FROM upstream_util
    WHERE date_key = DATE '2026-03-12' AND time_flag = 'A' AND is_md_lvl_flg <> 'P'
      AND starts_with(cmts_host_name, 'cmts')
    GROUP BY ALL
),
topo AS (
    SELECT cmts, mac_domain, COUNT(DISTINCT fwd_seg) AS segments
    FROM segment_topology
    WHERE received_date = DATE '2026-03-12'
    GROUP BY ALL
)
SELECT c.cmts_host_name, c.cmts_md_if_index,
       'md' || right(CAST(c.cmts_md_if_index AS VARCHAR), 2) AS mac_domain,
       c.ofdma_p95_mbps, c.scqam_p95_mbps, c.total_us_capacity_mbps,
       c.ofdma_p95_mbps + c.scqam_p95_mbps AS current_us_util_mbps, t.segments
FROM cap c
LEFT JOIN topo t ON t.cmts = c.cmts_host_name AND t.mac_domain = c.cmts_md_if_index
