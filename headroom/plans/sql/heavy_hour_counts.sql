-- Records per modem with downstream bytes of at least 2e9.
SELECT cm_mac_addr, COUNT(*) AS heavy_hours
FROM modem_usage
WHERE down_bytes >= 2000000000
GROUP BY cm_mac_addr
