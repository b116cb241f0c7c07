-- with _forecast_series
-- First month total load exceeds 75% of capacity without upgrades, and peak utilisation.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain,
       CAST(MIN(month) FILTER (WHERE total_mbps / NULLIF(capacity_mbps, 0) > 0.75) AS INTEGER) AS congested_month,
       MAX(total_mbps / NULLIF(capacity_mbps, 0)) AS peak_util
FROM _forecast_series
GROUP BY rid, phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain
