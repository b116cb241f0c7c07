-- Channel groups with more than one distinct p95 for the same kind, flag and day.
SELECT cmts_host_name, cmts_md_if_index, is_md_lvl_flg, time_flag, date_key,
       COUNT(DISTINCT ds_throughput_bps_95) AS p95_values,
       MIN(ds_throughput_bps_95) AS min_p95_bps,
       MAX(ds_throughput_bps_95) AS max_p95_bps
FROM channel_util
GROUP BY ALL
HAVING COUNT(DISTINCT ds_throughput_bps_95) > 1
