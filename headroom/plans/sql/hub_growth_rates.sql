-- Hub growth: largest single record per host in the last 31 days and the
-- same days a year earlier (MB, rounded half up to 2 places), the largest of
-- each hub's hosts, and the compound monthly rate between the two.
WITH tagged AS (
    SELECT cmts_host_name, down_bytes, up_bytes,
           CASE WHEN event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 31 DAY AND DATE '2026-03-15' - INTERVAL 1 DAY
                THEN 2 ELSE 1 END AS period
    FROM modem_usage
    WHERE event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 31 DAY AND DATE '2026-03-15' - INTERVAL 1 DAY
       OR event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 397 DAY AND DATE '2026-03-15' - INTERVAL 366 DAY
),
host_peaks AS (
    SELECT cmts_host_name, period,
           CAST(round(CAST(CAST(MAX(down_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pd,
           CAST(round(CAST(CAST(MAX(up_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pu
    FROM tagged
    GROUP BY cmts_host_name, period
),
hub_peaks AS (
    SELECT s.phub, h.period, MAX(h.pd) AS pd, MAX(h.pu) AS pu
    FROM host_peaks h
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) s ON h.cmts_host_name = s.cmts_name
    GROUP BY s.phub, h.period
)
SELECT c.phub,
       power(c.pd / NULLIF(p.pd, 0), 1.0 / 12) - 1 AS down_grow_rate,
       power(c.pu / NULLIF(p.pu, 0), 1.0 / 12) - 1 AS up_grow_rate
FROM hub_peaks c
LEFT JOIN hub_peaks p ON p.phub IS NOT DISTINCT FROM c.phub AND p.period = 1
WHERE c.period = 2
