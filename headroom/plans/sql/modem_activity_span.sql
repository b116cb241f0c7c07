-- First and last reporting day per modem and the days between.
SELECT cm_mac_addr, MIN(event_date_utc) AS min_polling_date, MAX(event_date_utc) AS max_polling_date,
       CAST(MAX(event_date_utc) - MIN(event_date_utc) AS INTEGER) AS active_days_span
FROM modem_usage
WHERE cm_mac_addr IS NOT NULL
GROUP BY cm_mac_addr
