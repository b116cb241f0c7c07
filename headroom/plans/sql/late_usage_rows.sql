-- Rows filed under a partition date other than the UTC date of their hour.
SELECT event_date_utc,
       CAST(start_time_utc AT TIME ZONE 'UTC' AS DATE) AS start_date,
       CAST(event_date_utc - CAST(start_time_utc AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS usage_rows
FROM modem_usage
WHERE start_time_utc IS NOT NULL
  AND CAST(start_time_utc AT TIME ZONE 'UTC' AS DATE) <> event_date_utc
GROUP BY 1, 2, 3
