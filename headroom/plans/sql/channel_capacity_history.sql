-- Daily capacity, per-kind p95 load and utilisation per host interface, all days.
WITH cap AS (
    SELECT cmts_host_name, cmts_md_if_index, date_key,
           SUM(capacity_bps) / 1e6 AS total_ds_capacity_mbps,
           MAX(CASE WHEN is_md_lvl_flg = 'O' THEN ds_throughput_bps_95 END) / 1e6 AS ofdm_p95_mbps,
           MAX(CASE WHEN is_md_lvl_flg = 'S' THEN ds_throughput_bps_95 END) / 1e6 AS scqam_p95_mbps
    FROM channel_util
    WHERE time_flag = 'A' AND is_md_lvl_flg IS NOT NULL AND is_md_lvl_flg <> 'P'
      AND starts_with(cmts_host_name, 'cmts')
    GROUP BY cmts_host_name, cmts_md_if_index, date_key
)
SELECT cmts_host_name, cmts_md_if_index, date_key,
       'md' || right(CAST(cmts_md_if_index AS VARCHAR), 2) AS mac_domain,
       total_ds_capacity_mbps, ofdm_p95_mbps, scqam_p95_mbps,
       ofdm_p95_mbps + scqam_p95_mbps AS current_md_util_mbps,
       (ofdm_p95_mbps + scqam_p95_mbps) / NULLIF(total_ds_capacity_mbps, 0) AS utilisation
FROM cap
