-- Mean and peak downstream Mbps per host and hour of day over the trailing week, and the busy hour.
WITH d AS (
    SELECT cmts_host_name, event_date_utc, hour(start_time_utc AT TIME ZONE 'UTC') AS hour,
           SUM(down_bytes) AS down_bytes
    FROM modem_usage
    WHERE CAST(event_date_utc AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-08 06:00:00' AND TIMESTAMP '2026-03-15 06:00:00'
      AND state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI')
      AND cmts_host_name IS NOT NULL AND start_time_utc IS NOT NULL
    GROUP BY 1, 2, 3
),
h AS (
    SELECT cmts_host_name, hour,
           SUM(down_bytes) * 8 / 1024 / 1024 / 3600 / COUNT(down_bytes) AS mean_down_mbps,
           MAX(down_bytes) * 8 / 1024 / 1024 / 3600 AS peak_down_mbps
    FROM d GROUP BY 1, 2
)
SELECT cmts_host_name, CAST(hour AS INTEGER) AS hour, mean_down_mbps, peak_down_mbps,
       coalesce(mean_down_mbps = MAX(mean_down_mbps) OVER (PARTITION BY cmts_host_name), false) AS busiest
FROM h
