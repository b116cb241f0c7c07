-- with capacity_snapshot
-- with weekly_usage_peaks
-- with hub_growth_rates
-- Domain profile: each capacity row joined to its label's usage state rows,
-- its host's site rows and its hub's growth triggers; hub sums over the joined
-- rows (all hubless rows one group); then whole-row distinct.
WITH joined AS (
    SELECT c.*,
           w.state, w.wk_max_cm, w.wk_peak_ds_mbps,
           w.md_iptv_sub_impact_mbps, w.iptv_subs_per_md, w.total_rhsi_only_subs_ium,
           s.cbu, s.eng_region, s.phub AS phub_raw,
           1 + g.down_grow_rate AS cmgr
    FROM capacity_snapshot c
    LEFT JOIN weekly_usage_peaks w ON w.cmts_host_name = c.cmts_host_name AND w.md = c.mac_domain
    LEFT JOIN site_map s ON s.cmts_name = c.cmts_host_name
    LEFT JOIN hub_growth_rates g ON g.phub = s.phub
),
hub AS (
    SELECT phub_raw,
           SUM(CASE WHEN state = '2_WAVE3_MANAGED' THEN wk_peak_ds_mbps END) AS tv_mbps,
           SUM(CASE WHEN state = '2_WAVE3_MANAGED' THEN wk_max_cm END) AS tv_subs,
           SUM(CASE WHEN state IN ('Valid', '1_WAVE3_HSI') THEN wk_max_cm END) AS net_subs
    FROM joined
    GROUP BY phub_raw
)
SELECT DISTINCT
       j.cmts_host_name || j.mac_domain AS xref,
       j.cmgr AS regional_rhsi_cmgr,
       0.75 / NULLIF(power(j.cmgr, 6), 0) + 0.01 AS regional_t5_trigger,
       0.75 / NULLIF(power(j.cmgr, 3), 0) AS regional_t1_trigger,
       0.75 / NULLIF(power(j.cmgr, 6), 0) AS regional_t3_4_trigger,
       coalesce(j.cbu, 'N/A') AS cbu,
       j.eng_region,
       coalesce(j.phub_raw, 'N/A') AS phub,
       j.cmts_host_name AS cmts_name,
       j.cmts_md_if_index,
       j.topo_mac_domain,
       j.mac_domain,
       j.total_ds_capacity_mbps AS total_ds_capacity_in_mbps_scqam_ofdm,
       j.current_md_util_mbps,
       j.ct_fwd_seg_in_md AS current_ct_fwds_in_md,
       j.total_rhsi_only_subs_ium,
       h.tv_mbps / NULLIF(h.tv_subs, 0) AS iptv_throughput_by_phub,
       j.total_rhsi_only_subs_ium / NULLIF(h.net_subs, 0) * 100 AS md_perc_of_site,
       j.md_iptv_sub_impact_mbps,
       j.iptv_subs_per_md,
       j.md_iptv_sub_impact_mbps / NULLIF(j.total_ds_capacity_mbps, 0) AS iptv_perc_of_total_cap,
       CASE WHEN j.current_md_util_mbps - j.md_iptv_sub_impact_mbps >= 1
            THEN j.current_md_util_mbps - j.md_iptv_sub_impact_mbps ELSE 1 END AS current_md_rhsi_only_mbps,
       j.current_md_util_mbps / NULLIF(j.total_ds_capacity_mbps, 0) AS current_perc_util_per_ium,
       CAST(0.05 AS DOUBLE) AS perc_traffic_with_caps,
       CAST(0.30 AS DOUBLE) AS perc_increase_in_traffic_with_no_caps,
       CAST(0.195 AS DOUBLE) AS iptv_savings,
       CAST(0.13 AS DOUBLE) AS reduction_of_gb_suspension,
       CAST(0.58 AS DOUBLE) AS gb_concurrency
FROM joined j
LEFT JOIN hub h ON h.phub_raw IS NOT DISTINCT FROM j.phub_raw
