-- with capacity_snapshot
-- with weekly_usage_peaks
-- with tv_throughput_p95
-- One sheet per host and label across capacity, internet subscribers and TV throughput.
WITH i AS (
    SELECT DISTINCT cmts_host_name, cmts_md_if_index, mac_domain, total_ds_capacity_mbps, current_md_util_mbps
    FROM capacity_snapshot
),
cap AS (
    SELECT cmts_host_name, mac_domain, SUM(total_ds_capacity_mbps) AS capacity_mbps,
           CASE WHEN COUNT(current_md_util_mbps) = COUNT(*) THEN SUM(current_md_util_mbps) END AS util_mbps
    FROM i GROUP BY 1, 2
),
net AS (
    SELECT cmts_host_name, md AS mac_domain, MAX(total_rhsi_only_subs_ium) AS internet_subs
    FROM weekly_usage_peaks GROUP BY 1, 2
),
tv AS (
    SELECT cmts_host_name, mac_domain, throughput_ninety_fifth_mbps_iptv AS tv_p95_mbps, iptv_distinct_device AS tv_devices
    FROM tv_throughput_p95 WHERE cmts_host_name IS NOT NULL
),
k AS (
    SELECT cmts_host_name, mac_domain FROM cap
    UNION SELECT cmts_host_name, mac_domain FROM net
    UNION SELECT cmts_host_name, mac_domain FROM tv
)
SELECT k.cmts_host_name, k.mac_domain, cap.capacity_mbps, cap.util_mbps, net.internet_subs,
       tv.tv_p95_mbps, tv.tv_devices,
       cap.cmts_host_name IS NOT NULL AS in_capacity,
       net.cmts_host_name IS NOT NULL AS in_usage,
       tv.cmts_host_name IS NOT NULL AS in_tv
FROM k
LEFT JOIN cap ON cap.cmts_host_name = k.cmts_host_name AND cap.mac_domain IS NOT DISTINCT FROM k.mac_domain
LEFT JOIN net ON net.cmts_host_name = k.cmts_host_name AND net.mac_domain IS NOT DISTINCT FROM k.mac_domain
LEFT JOIN tv ON tv.cmts_host_name = k.cmts_host_name AND tv.mac_domain IS NOT DISTINCT FROM k.mac_domain
