-- Network-wide daily rows, bytes, modems and hosts per state.
SELECT event_date_utc, state, COUNT(*) AS usage_rows, SUM(down_bytes) AS down_bytes, SUM(up_bytes) AS up_bytes,
       COUNT(DISTINCT cm_mac_addr) AS modems, COUNT(DISTINCT cmts_host_name) AS hosts
FROM modem_usage
GROUP BY event_date_utc, state
