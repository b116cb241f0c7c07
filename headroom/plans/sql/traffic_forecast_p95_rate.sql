-- with _forecast_series_p95
-- Total traffic forecast with each MAC domain's own TV p95 as the Mbps per added subscriber.
SELECT phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain, month,
       rhsi_mbps, iptv_mbps, total_mbps
FROM _forecast_series_p95
