-- with _upgrade_steps
-- Upgrade plan per baseline row with a known hub and month 1..17.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain, month,
       util_prev_month, t1, t34, adj
FROM _upgrade_steps
