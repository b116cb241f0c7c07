-- Every state value with its rows, modems, dates and whether the forecast reads it.
SELECT state, COUNT(*) AS usage_rows, COUNT(DISTINCT cm_mac_addr) AS modems,
       MIN(event_date_utc) AS first_date, MAX(event_date_utc) AS last_date,
       coalesce(state IN ('2_WAVE3_MANAGED', 'Valid', '1_WAVE3_HSI'), false) AS known
FROM modem_usage
GROUP BY state
