-- with _forecast_series
-- Internet, TV and total projected load per baseline row with a known hub and month.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain, month,
       rhsi_mbps, iptv_mbps, total_mbps
FROM _forecast_series
