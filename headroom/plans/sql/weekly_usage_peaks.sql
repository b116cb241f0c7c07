-- Weekly usage peaks: hourly sums per interface and state over the trailing
-- week, their daily and weekly maxima per host and label, and the TV and
-- internet figures spread to every state row of the label.
WITH wk AS (
    SELECT *
    FROM modem_usage
    WHERE CAST(event_date_utc AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-08 06:00:00' AND TIMESTAMP '2026-03-15 06:00:00'
      AND state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI')
      AND cmts_host_name IS NOT NULL
),
hourly AS (
    SELECT cmts_host_name,
           cmts_md_if_index,
           state,
           event_date_utc,
           hour(start_time_utc AT TIME ZONE 'UTC') AS hr,
           SUM(up_bytes) * 8 / 1024 / 1024 / 3600 AS us,
           SUM(down_bytes) * 8 / 1024 / 1024 / 3600 AS ds,
           COUNT(DISTINCT cm_mac_addr) AS cm
    FROM wk
    GROUP BY cmts_host_name, cmts_md_if_index, state, event_date_utc, hour(start_time_utc AT TIME ZONE 'UTC')
),
daily AS (
    SELECT cmts_host_name,
           'md' || right(CAST(cmts_md_if_index AS VARCHAR), 2) AS md,
           state,
           event_date_utc,
           MAX(us) AS us,
           MAX(ds) AS ds,
           MAX(us / NULLIF(cm, 0)) AS wus,
           MAX(us / NULLIF(cm, 0)) AS wds,
           MAX(cm) AS cm
    FROM hourly
    GROUP BY 1, 2, 3, 4
),
weekly AS (
    SELECT cmts_host_name, md, state,
           MAX(cm) AS wk_max_cm,
           MAX(us) AS wk_peak_us_mbps,
           MAX(ds) AS wk_peak_ds_mbps,
           MAX(wus) AS wk_peak_weighted_us_mbps,
           MAX(wds) AS wk_peak_weighted_ds_mbps
    FROM daily
    GROUP BY 1, 2, 3
)
SELECT regexp_extract(cmts_host_name, '[.]([^.]*)$', 1) AS region,
       cmts_host_name,
       md,
       cmts_host_name || md AS lookup,
       state,
       wk_max_cm,
       wk_peak_us_mbps,
       wk_peak_ds_mbps,
       wk_peak_weighted_us_mbps,
       wk_peak_weighted_ds_mbps,
       MAX(CASE WHEN state = '2_WAVE3_MANAGED' THEN wk_peak_ds_mbps END) OVER (PARTITION BY cmts_host_name, md) AS md_iptv_sub_impact_mbps,
       MAX(CASE WHEN state = '2_WAVE3_MANAGED' THEN wk_max_cm END) OVER (PARTITION BY cmts_host_name, md) AS iptv_subs_per_md,
       MAX(CASE WHEN state IN ('Valid', '1_WAVE3_HSI') THEN wk_max_cm END) OVER (PARTITION BY cmts_host_name, md) AS total_rhsi_only_subs_ium
FROM weekly
