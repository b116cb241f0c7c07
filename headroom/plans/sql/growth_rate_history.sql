-- Hub growth rates for eight run dates a week apart ending 2026-03-15.
WITH runs AS (
    SELECT CAST(DATE '2026-03-15' - r * INTERVAL 7 DAY AS DATE) AS run_date FROM range(0, 8) t(r)
),
tagged AS (
    SELECT r.run_date, u.cmts_host_name, u.down_bytes, u.up_bytes,
           CASE WHEN u.event_date_utc BETWEEN r.run_date - INTERVAL 31 DAY AND r.run_date - INTERVAL 1 DAY THEN 2 ELSE 1 END AS period
    FROM modem_usage u
    JOIN runs r
      ON u.event_date_utc BETWEEN r.run_date - INTERVAL 31 DAY AND r.run_date - INTERVAL 1 DAY
      OR u.event_date_utc BETWEEN r.run_date - INTERVAL 397 DAY AND r.run_date - INTERVAL 366 DAY
),
host_peaks AS (
    SELECT run_date, cmts_host_name, period,
           CAST(round(CAST(CAST(MAX(down_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pd,
           CAST(round(CAST(CAST(MAX(up_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pu
    FROM tagged
    GROUP BY 1, 2, 3
),
hub_peaks AS (
    SELECT h.run_date, s.phub, h.period, MAX(h.pd) AS pd, MAX(h.pu) AS pu
    FROM host_peaks h
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) s ON h.cmts_host_name = s.cmts_name
    GROUP BY 1, 2, 3
)
SELECT c.run_date, c.phub,
       power(c.pd / NULLIF(p.pd, 0), 1.0 / 12) - 1 AS down_grow_rate,
       power(c.pu / NULLIF(p.pu, 0), 1.0 / 12) - 1 AS up_grow_rate
FROM hub_peaks c
LEFT JOIN hub_peaks p ON p.run_date = c.run_date AND p.phub IS NOT DISTINCT FROM c.phub AND p.period = 1
WHERE c.period = 2
