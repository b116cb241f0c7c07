-- Hourly throughput and active modems per host interface and state, whole history.
WITH h AS (
    SELECT cmts_host_name, cmts_md_if_index, state, event_date_utc,
           hour(start_time_utc AT TIME ZONE 'UTC') AS hour,
           SUM(up_bytes) * 8 / 1024 / 1024 / 3600 AS up_mbps,
           SUM(down_bytes) * 8 / 1024 / 1024 / 3600 AS down_mbps,
           COUNT(DISTINCT cm_mac_addr) AS modems,
           COUNT(*) AS usage_rows
    FROM modem_usage
    WHERE cmts_host_name IS NOT NULL AND state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI')
    GROUP BY ALL
)
SELECT cmts_host_name, cmts_md_if_index, state, event_date_utc, CAST(hour AS INTEGER) AS hour,
       up_mbps, down_mbps, modems, usage_rows,
       up_mbps / NULLIF(modems, 0) AS up_per_modem,
       down_mbps / NULLIF(modems, 0) AS down_per_modem
FROM h
