-- Modems per hub and service now and in the same days a year earlier.
WITH seen AS (
    SELECT DISTINCT s.phub, CASE WHEN u.state = '2_WAVE3_MANAGED' THEN 'TV' ELSE 'internet' END AS service, u.cm_mac_addr,
           u.event_date_utc >= DATE '2026-02-12' AS now
    FROM modem_usage u
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) s ON s.cmts_name = u.cmts_host_name
    WHERE u.state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI') AND u.cm_mac_addr IS NOT NULL
      AND (u.event_date_utc BETWEEN DATE '2026-02-12' AND DATE '2026-03-14'
           OR u.event_date_utc BETWEEN DATE '2025-02-11' AND DATE '2025-03-14')
),
modems AS (
    SELECT phub, service, cm_mac_addr, bool_or(now) AS now, bool_or(NOT now) AS before FROM seen GROUP BY ALL
)
SELECT phub, service, COUNT(*) FILTER (now) AS modems_now, COUNT(*) FILTER (before) AS modems_before,
       COUNT(*) FILTER (now AND before) AS kept, COUNT(*) FILTER (NOT before) AS joined, COUNT(*) FILTER (NOT now) AS departed
FROM modems
GROUP BY phub, service
