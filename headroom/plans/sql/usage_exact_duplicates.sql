-- Whole usage rows delivered more than once, with their copies.
SELECT cmts_host_name, cmts_md_if_index, cm_mac_addr, state, event_date_utc, start_time_utc,
       down_bytes, up_bytes, COUNT(*) AS copies
FROM modem_usage
GROUP BY ALL
HAVING COUNT(*) > 1
