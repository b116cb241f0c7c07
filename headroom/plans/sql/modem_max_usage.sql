-- Largest hourly downstream and upstream bytes per modem.
SELECT cm_mac_addr, MAX(down_bytes) AS max_down_bytes, MAX(up_bytes) AS max_up_bytes
FROM modem_usage
WHERE cm_mac_addr IS NOT NULL
GROUP BY cm_mac_addr
