-- The typed subscriber plan, one row per input row.
SELECT CAST(forecast_date AS DATE) AS forecast_date, CAST(forecast_subscriber AS DOUBLE) AS forecast_subscriber
FROM subscriber_forecast
