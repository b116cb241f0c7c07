-- Weekly peaks per host, label and state for the four weeks ending 2026-03-15 06:00 UTC.
WITH weeks AS (
    SELECT w, TIMESTAMP '2026-03-15 06:00:00' - w * INTERVAL 7 DAY AS week_end_ts FROM range(0, 4) t(w)
),
hourly AS (
    SELECT cmts_host_name, cmts_md_if_index, state, event_date_utc,
           SUM(up_bytes) * 8 / 1024 / 1024 / 3600 AS us,
           SUM(down_bytes) * 8 / 1024 / 1024 / 3600 AS ds,
           COUNT(DISTINCT cm_mac_addr) AS cm
    FROM modem_usage
    WHERE state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI') AND cmts_host_name IS NOT NULL
    GROUP BY cmts_host_name, cmts_md_if_index, state, event_date_utc, hour(start_time_utc AT TIME ZONE 'UTC')
)
SELECT CAST(w.week_end_ts AS DATE) AS week_end, h.cmts_host_name,
       'md' || right(CAST(h.cmts_md_if_index AS VARCHAR), 2) AS md, h.state,
       MAX(h.ds) AS wk_peak_ds_mbps, MAX(h.us) AS wk_peak_us_mbps, MAX(h.cm) AS wk_max_cm
FROM hourly h
JOIN weeks w
  ON CAST(h.event_date_utc AS TIMESTAMP) BETWEEN w.week_end_ts - INTERVAL 7 DAY AND w.week_end_ts
GROUP BY 1, 2, 3, 4
