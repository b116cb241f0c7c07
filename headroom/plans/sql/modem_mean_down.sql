-- Every usage row with its modem's mean downstream bytes (0 when none).
SELECT cm_mac_addr, start_time_utc, state, down_bytes,
       coalesce(AVG(down_bytes) OVER (PARTITION BY cm_mac_addr), 0) AS mean_down_bytes
FROM modem_usage
