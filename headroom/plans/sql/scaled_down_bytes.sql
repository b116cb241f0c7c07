-- Every usage row with downstream bytes min-max scaled between 0 and 4.5e9.
SELECT cm_mac_addr, start_time_utc, state, down_bytes,
       (CAST(down_bytes AS DOUBLE) - 0.0) / (4500000000.0 - 0.0) AS n_ttp
FROM modem_usage
