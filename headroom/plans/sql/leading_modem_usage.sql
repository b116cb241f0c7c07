-- Every usage row with its modem's mean bytes over the 1 to 7 days after it (0 when none).
SELECT u.cm_mac_addr, u.start_time_utc, u.state, u.down_bytes, u.up_bytes,
       coalesce((SELECT AVG(v.down_bytes) FROM modem_usage v
                 WHERE v.cm_mac_addr IS NOT DISTINCT FROM u.cm_mac_addr
                   AND v.start_time_utc BETWEEN u.start_time_utc + INTERVAL 1 DAY AND u.start_time_utc + INTERVAL 7 DAY), 0) AS leading_down,
       coalesce((SELECT AVG(v.up_bytes) FROM modem_usage v
                 WHERE v.cm_mac_addr IS NOT DISTINCT FROM u.cm_mac_addr
                   AND v.start_time_utc BETWEEN u.start_time_utc + INTERVAL 1 DAY AND u.start_time_utc + INTERVAL 7 DAY), 0) AS leading_up
FROM modem_usage u
