-- Internet forecast made as of September 2024 against the loads measured later.
WITH h AS (
    SELECT s.phub, l.month, l.cmts_host_name, l.cmts_md_if_index, MAX(l.peak_down_bytes) AS peak, MAX(l.internet_ds_bps) AS load
    FROM load_history l
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) s ON s.cmts_name = l.cmts_host_name
    WHERE l.cmts_md_if_index IS NOT NULL
    GROUP BY ALL
),
peaks AS (
    SELECT phub, month, MAX(CAST(round(CAST(CAST(peak / 1e6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)) AS peak
    FROM h
    GROUP BY phub, month
),
growth AS (
    SELECT n.phub, power(n.peak / NULLIF(b.peak, 0), 1.0 / 12) AS g
    FROM peaks n
    JOIN peaks b ON b.phub IS NOT DISTINCT FROM n.phub AND b.month = DATE '2023-09-01'
    WHERE n.month = DATE '2024-09-01'
),
pairs AS (
    SELECT b.phub, CAST(date_diff('month', b.month, m.month) AS INTEGER) AS k, b.load AS was, m.load AS measured
    FROM h b
    JOIN h m ON m.phub IS NOT DISTINCT FROM b.phub AND m.cmts_host_name = b.cmts_host_name
            AND m.cmts_md_if_index = b.cmts_md_if_index
    WHERE b.month = DATE '2024-09-01' AND m.month > b.month AND b.load IS NOT NULL AND m.load IS NOT NULL
)
SELECT p.phub, p.k AS month, COUNT(*) AS domains, SUM(p.was * power(g.g, p.k)) / 1e6 AS forecast_mbps,
       SUM(p.measured) / 1e6 AS measured_mbps,
       SUM(p.was * power(g.g, p.k)) / NULLIF(SUM(p.measured), 0) - 1 AS relative_error
FROM pairs p
LEFT JOIN growth g ON g.phub IS NOT DISTINCT FROM p.phub
WHERE p.k <= 17
GROUP BY p.phub, p.k
