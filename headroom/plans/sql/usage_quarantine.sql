-- Rows and distinct modems per validation reason (first rule broken, else ok).
WITH c AS (
    SELECT cm_mac_addr,
           CASE WHEN cmts_host_name IS NULL THEN 'null_host'
                WHEN cmts_md_if_index IS NULL THEN 'null_interface'
                WHEN cm_mac_addr IS NULL THEN 'null_modem'
                WHEN start_time_utc IS NULL THEN 'null_time'
                WHEN down_bytes IS NULL OR up_bytes IS NULL THEN 'null_bytes'
                WHEN down_bytes < 0 OR up_bytes < 0 THEN 'negative_bytes'
                WHEN state IS NULL OR state NOT IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI') THEN 'unknown_state'
                ELSE 'ok' END AS reason
    FROM modem_usage
)
SELECT reason, COUNT(*) AS usage_rows, COUNT(DISTINCT cm_mac_addr) AS modems
FROM c
GROUP BY reason
