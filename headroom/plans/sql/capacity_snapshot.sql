-- Capacity snapshot: channel groups of the day three days before the run
-- (run 2026-03-15 06:00 UTC, so 2026-03-12), summed per host interface and
-- left-joined to topology interfaces of the same host and label.
WITH kept AS (
    SELECT *
    FROM channel_util
    WHERE date_key = DATE '2026-03-12'
      AND time_flag = 'A'
      AND is_md_lvl_flg IS NOT NULL
      AND is_md_lvl_flg <> 'P'
      AND starts_with(cmts_host_name, 'cmts')
),
cap AS (
    SELECT cmts_host_name,
           cmts_md_if_index,
           SUM(capacity_bps) / 1e6 AS total_ds_capacity_mbps,
           MAX(CASE WHEN is_md_lvl_flg = 'O' THEN ds_throughput_bps_95 END) / 1e6 AS ofdm_p95_mbps,
           MAX(CASE WHEN is_md_lvl_flg = 'S' THEN ds_throughput_bps_95 END) / 1e6 AS scqam_p95_mbps
    FROM kept
    GROUP BY cmts_host_name, cmts_md_if_index
),
topo AS (
    SELECT cmts,
           mac_domain,
           'md' || right(CAST(mac_domain AS VARCHAR), 2) AS label,
           COUNT(DISTINCT fwd_seg) AS ct_fwd_seg_in_md
    FROM segment_topology
    WHERE received_date = DATE '2026-03-12'
    GROUP BY cmts, mac_domain
)
SELECT regexp_extract(c.cmts_host_name, '[.]([^.]*)$', 1) AS region,
       c.cmts_host_name,
       c.cmts_md_if_index,
       'md' || right(CAST(c.cmts_md_if_index AS VARCHAR), 2) AS mac_domain,
       c.ofdm_p95_mbps,
       c.scqam_p95_mbps,
       c.total_ds_capacity_mbps,
       c.ofdm_p95_mbps + c.scqam_p95_mbps AS current_md_util_mbps,
       t.mac_domain AS topo_mac_domain,
       t.ct_fwd_seg_in_md
FROM cap c
LEFT JOIN topo t
  ON t.cmts = c.cmts_host_name
 AND t.label = 'md' || right(CAST(c.cmts_md_if_index AS VARCHAR), 2)
