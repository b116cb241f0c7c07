-- with weekly_usage_peaks
-- with capacity_snapshot
-- with tv_throughput_p95
-- Per label with usage in the week: which other inputs know it.
SELECT DISTINCT w.cmts_host_name, w.md,
       EXISTS (SELECT 1 FROM capacity_snapshot c WHERE c.cmts_host_name = w.cmts_host_name AND c.mac_domain = w.md) AS has_capacity,
       EXISTS (SELECT 1 FROM capacity_snapshot c WHERE c.cmts_host_name = w.cmts_host_name AND c.mac_domain = w.md
                                                  AND c.ct_fwd_seg_in_md IS NOT NULL) AS has_topology,
       EXISTS (SELECT 1 FROM site_map s WHERE s.cmts_name = w.cmts_host_name) AS has_site,
       EXISTS (SELECT 1 FROM tv_throughput_p95 t WHERE t.cmts_host_name = w.cmts_host_name AND t.mac_domain = w.md) AS has_tv
FROM weekly_usage_peaks w
