-- Monthly archive merged with the months that raw usage still covers.
WITH u AS (
    SELECT DISTINCT * FROM modem_usage
    WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL AND start_time_utc IS NOT NULL
),
h AS (
    SELECT date_trunc('hour', start_time_utc AT TIME ZONE 'UTC') AS hour, cmts_host_name, cmts_md_if_index, MAX(down_bytes) AS peak,
           SUM(down_bytes) FILTER (state IN ('Valid', '1_WAVE3_HSI')) AS internet
    FROM u GROUP BY ALL
),
merged AS (
    SELECT CAST(date_trunc('month', hour) AS DATE) AS month, cmts_host_name, cmts_md_if_index, peak, internet * 8 // 3600 AS load FROM h
    UNION ALL
    SELECT month, cmts_host_name, cmts_md_if_index, peak_down_bytes, internet_ds_bps FROM load_history
    WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL
)
SELECT month, cmts_host_name, cmts_md_if_index, MAX(peak) AS peak_down_bytes, CAST(MAX(load) AS BIGINT) AS internet_ds_bps
FROM merged GROUP BY month, cmts_host_name, cmts_md_if_index
