-- with channel_capacity_history
-- Three measures of an interface's load side by side.
WITH hours AS (
    SELECT cmts_host_name, cmts_md_if_index, date_trunc('hour', start_time_utc AT TIME ZONE 'UTC') AS hour, SUM(down_bytes * 8.0 / 3600 / 1e6) AS mbps
    FROM modem_usage GROUP BY ALL
),
loads AS (
    SELECT cmts_host_name, cmts_md_if_index, CAST(hour AS DATE) AS day, quantile_cont(mbps, 0.95) AS u, CAST(NULL AS DOUBLE) AS c, CAST(NULL AS DOUBLE) AS s
    FROM hours GROUP BY ALL
    UNION ALL
    SELECT cmts_host_name, cmts_md_if_index, date_key, NULL, current_md_util_mbps, NULL FROM channel_capacity_history
    UNION ALL
    SELECT cmts, mac_domain, received_date, NULL, NULL, SUM(load)
    FROM (SELECT cmts, mac_domain, received_date, fwd_seg, MAX(ds_throughput_bps_95) / 1e6 AS load FROM segment_load WHERE fwd_seg IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
days AS (
    SELECT cmts_host_name, cmts_md_if_index, day, MAX(u) AS usage_mbps, MAX(c) AS channel_mbps, MAX(s) AS segment_mbps
    FROM loads WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(usage_mbps IS NOT NULL AS INTEGER) + CAST(channel_mbps IS NOT NULL AS INTEGER) + CAST(segment_mbps IS NOT NULL AS INTEGER) AS sources,
       CASE WHEN sources > 1
            THEN greatest(usage_mbps, channel_mbps, segment_mbps) / NULLIF(least(usage_mbps, channel_mbps, segment_mbps), 0) END AS spread
FROM days
WHERE coalesce(usage_mbps, channel_mbps, segment_mbps) IS NOT NULL
