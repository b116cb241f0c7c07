-- with _forecast_series
-- Projected TV load per baseline row with a known hub and month.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain, month, iptv_mbps
FROM _forecast_series
