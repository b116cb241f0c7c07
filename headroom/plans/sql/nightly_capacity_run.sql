-- with _upgrade_steps
-- The nightly run returns the upgrade plan of the run.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain, month,
       util_prev_month, t1, t34, adj
FROM _upgrade_steps
