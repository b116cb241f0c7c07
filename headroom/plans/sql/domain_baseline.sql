-- with domain_profile
-- with tv_throughput_p95
-- Baseline: profile rows of labels with TV usage in the week, with their TV p95.
SELECT p.xref, p.regional_rhsi_cmgr, p.regional_t5_trigger, p.regional_t1_trigger, p.regional_t3_4_trigger,
       p.cbu, p.eng_region, p.phub, p.cmts_name, p.cmts_md_if_index, p.topo_mac_domain, p.mac_domain,
       p.total_ds_capacity_in_mbps_scqam_ofdm, p.current_md_util_mbps, p.current_ct_fwds_in_md,
       p.total_rhsi_only_subs_ium, p.iptv_throughput_by_phub, p.md_perc_of_site, p.md_iptv_sub_impact_mbps,
       p.iptv_subs_per_md, p.iptv_perc_of_total_cap, p.current_md_rhsi_only_mbps, p.current_perc_util_per_ium,
       t.cmts_host_name, t.region, t.throughput_ninety_fifth_mbps_iptv
FROM domain_profile p
JOIN tv_throughput_p95 t
  ON t.xref = p.xref AND t.cmts_host_name = p.cmts_name AND t.mac_domain = p.mac_domain
