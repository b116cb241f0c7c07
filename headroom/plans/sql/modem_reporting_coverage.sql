-- Reporting days per modem between 2026-02-13 and 2026-03-15 and their share of 31 days.
SELECT cm_mac_addr, COUNT(DISTINCT event_date_utc) AS reporting_days,
       COUNT(DISTINCT event_date_utc) / 31.0 AS coverage
FROM modem_usage
WHERE event_date_utc BETWEEN DATE '2026-02-13' AND DATE '2026-03-15'
GROUP BY cm_mac_addr
