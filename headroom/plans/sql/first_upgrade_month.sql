-- with _upgrade_steps
-- First upgrade month and kind per forecast row, upgrades taken and month-0 utilisation.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain,
       CAST(MIN(month) FILTER (WHERE t1 = 1 OR t34 = 1) AS INTEGER) AS first_month,
       arg_min(CASE WHEN t1 = 1 THEN 'T1' ELSE 'T3/4' END, month) FILTER (WHERE t1 = 1 OR t34 = 1) AS first_kind,
       CAST(COUNT(*) FILTER (WHERE t1 = 1 OR t34 = 1) AS INTEGER) AS upgrades,
       MAX(util_prev_month) FILTER (WHERE month = 1) AS util_month0
FROM _upgrade_steps
GROUP BY rid, phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain
