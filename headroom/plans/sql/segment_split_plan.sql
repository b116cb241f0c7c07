-- with upgrade_forecast
-- Busiest forward segment of every MAC domain that has several.
WITH seg AS (
    SELECT DISTINCT cmts, mac_domain, fwd_seg
    FROM segment_topology
    WHERE received_date = DATE '2026-03-12' AND cmts IS NOT NULL AND mac_domain IS NOT NULL AND fwd_seg IS NOT NULL
),
measured AS (
    SELECT s.*, (SELECT MAX(l.ds_throughput_bps_95) FROM segment_load l
                 WHERE l.received_date = DATE '2026-03-12' AND l.cmts = s.cmts AND l.mac_domain = s.mac_domain
                   AND l.fwd_seg = s.fwd_seg) AS load
    FROM seg s
),
placed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY cmts, mac_domain ORDER BY load DESC NULLS LAST, fwd_seg) AS place FROM measured
)
SELECT cmts, mac_domain, COUNT(*) AS segments, COUNT(load) AS measured_segments,
       MAX(CASE WHEN place = 1 AND load IS NOT NULL THEN fwd_seg END) AS split_segment,
       MAX(CASE WHEN place = 1 THEN load END) / 1e6 AS split_mbps,
       MAX(CASE WHEN place = 1 THEN load END) / NULLIF(SUM(load), 0) AS split_share,
       (SELECT MIN(month) FROM upgrade_forecast u
        WHERE u.t1 = 1 AND u.cmts_name = placed.cmts AND u.cmts_md_if_index = placed.mac_domain) AS first_t1_month
FROM placed
GROUP BY cmts, mac_domain
HAVING COUNT(*) > 1
