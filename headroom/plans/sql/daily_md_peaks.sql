-- with hourly_md_usage
-- Busiest-hour measures per host, label, state and day (each measure's own maximum).
SELECT cmts_host_name, 'md' || right(CAST(cmts_md_if_index AS VARCHAR), 2) AS md, state, event_date_utc,
       MAX(up_mbps) AS peak_up_mbps, MAX(down_mbps) AS peak_down_mbps, MAX(modems) AS peak_modems,
       MAX(up_per_modem) AS peak_up_per_modem, MAX(down_per_modem) AS peak_down_per_modem
FROM hourly_md_usage
GROUP BY 1, 2, 3, 4
