-- Hub growth with and without byte counts above what the interface can carry.
WITH dl AS (
    SELECT cmts_host_name, cmts_md_if_index, MAX(bps) AS bps
    FROM (SELECT cmts_host_name, cmts_md_if_index, date_key, SUM(capacity_bps) AS bps FROM channel_util WHERE time_flag = 'A' AND is_md_lvl_flg <> 'P' GROUP BY ALL)
    GROUP BY ALL
),
ul AS (
    SELECT cmts_host_name, cmts_md_if_index, MAX(bps) AS bps
    FROM (SELECT cmts_host_name, cmts_md_if_index, date_key, SUM(capacity_bps) AS bps FROM upstream_util WHERE time_flag = 'A' AND is_md_lvl_flg <> 'P' GROUP BY ALL)
    GROUP BY ALL
),
u AS (
    SELECT m.cmts_host_name, m.down_bytes AS d, m.up_bytes AS p, event_date_utc >= DATE '2026-02-12' AS now,
           coalesce(dl.bps > 0 AND m.down_bytes * 8.0 / 3600 > dl.bps, false) AS false_d,
           coalesce(ul.bps > 0 AND m.up_bytes * 8.0 / 3600 > ul.bps, false) AS false_p
    FROM modem_usage m LEFT JOIN dl USING (cmts_host_name, cmts_md_if_index) LEFT JOIN ul USING (cmts_host_name, cmts_md_if_index)
    WHERE event_date_utc BETWEEN DATE '2026-02-12' AND DATE '2026-03-14' OR event_date_utc BETWEEN DATE '2025-02-11' AND DATE '2025-03-14'
),
hubs AS (
    SELECT phub, COUNT(*) FILTER (now) AS current, COUNT(*) FILTER (false_d OR false_p) AS false_records,
           MAX(d) FILTER (now) AS d2, MAX(d) FILTER (NOT now) AS d1, MAX(p) FILTER (now) AS p2, MAX(p) FILTER (NOT now) AS p1,
           MAX(d) FILTER (now AND NOT false_d) AS cd2, MAX(d) FILTER (NOT now AND NOT false_d) AS cd1,
           MAX(p) FILTER (now AND NOT false_p) AS cp2, MAX(p) FILTER (NOT now AND NOT false_p) AS cp1
    FROM u JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) ON cmts_name = cmts_host_name
    GROUP BY phub
),
mb AS (
    SELECT phub, current, false_records, COLUMNS('^c?[dp][12]$') / 1e6 FROM hubs
),
rounded AS (
    SELECT phub, current, false_records, CAST(round(CAST(CAST(COLUMNS('^c?[dp][12]$') AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) FROM mb
)
SELECT phub, power(d2 / NULLIF(d1, 0), 1.0 / 12) - 1 AS down_grow_rate, power(p2 / NULLIF(p1, 0), 1.0 / 12) - 1 AS up_grow_rate,
       power(cd2 / NULLIF(cd1, 0), 1.0 / 12) - 1 AS clean_down_grow_rate, power(cp2 / NULLIF(cp1, 0), 1.0 / 12) - 1 AS clean_up_grow_rate, false_records
FROM rounded WHERE current > 0
