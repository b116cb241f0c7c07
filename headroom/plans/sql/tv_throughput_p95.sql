-- Exact 95th percentile of hourly TV downstream bytes per host and label over
-- the trailing week (NULL hosts kept), in Mbps, and distinct TV modems.
WITH tv AS (
    SELECT cmts_host_name,
           'md' || right(CAST(cmts_md_if_index AS VARCHAR), 2) AS mac_domain,
           cm_mac_addr,
           down_bytes
    FROM modem_usage
    WHERE state = '2_WAVE3_MANAGED'
      AND CAST(event_date_utc AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-08 06:00:00' AND TIMESTAMP '2026-03-15 06:00:00'
)
SELECT cmts_host_name || mac_domain AS xref,
       cmts_host_name,
       mac_domain,
       coalesce(regexp_extract(cmts_host_name, '[.]([^.]*)$', 1), '') AS region,
       quantile_cont(down_bytes, 0.95) * 8 / 1024 / 1024 / 3600 AS throughput_ninety_fifth_mbps_iptv,
       COUNT(DISTINCT cm_mac_addr) AS iptv_distinct_device
FROM tv
GROUP BY cmts_host_name, mac_domain
