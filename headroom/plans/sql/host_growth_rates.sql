-- Per host: current and year-earlier peak records (MB) and compound monthly growth.
WITH tagged AS (
    SELECT cmts_host_name, down_bytes, up_bytes,
           CASE WHEN event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 31 DAY AND DATE '2026-03-15' - INTERVAL 1 DAY
                THEN 2 ELSE 1 END AS period
    FROM modem_usage
    WHERE cmts_host_name IS NOT NULL
      AND (event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 31 DAY AND DATE '2026-03-15' - INTERVAL 1 DAY
        OR event_date_utc BETWEEN DATE '2026-03-15' - INTERVAL 397 DAY AND DATE '2026-03-15' - INTERVAL 366 DAY)
),
p AS (
    SELECT cmts_host_name, period,
           CAST(round(CAST(CAST(MAX(down_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pd,
           CAST(round(CAST(CAST(MAX(up_bytes) / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pu
    FROM tagged
    GROUP BY cmts_host_name, period
)
SELECT c.cmts_host_name, c.pd AS peak_down_mb, c.pu AS peak_up_mb, p.pd AS prior_peak_down_mb, p.pu AS prior_peak_up_mb,
       power(c.pd / NULLIF(p.pd, 0), 1.0 / 12) - 1 AS down_grow_rate,
       power(c.pu / NULLIF(p.pu, 0), 1.0 / 12) - 1 AS up_grow_rate
FROM p c LEFT JOIN p ON p.cmts_host_name = c.cmts_host_name AND p.period = 1
WHERE c.period = 2
