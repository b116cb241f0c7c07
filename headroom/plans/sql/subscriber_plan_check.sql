-- Plan row used by each of the twelve allocation months.
WITH p AS (
    SELECT row_number() OVER (ORDER BY forecast_date NULLS LAST, forecast_subscriber) AS k,
           forecast_date, CAST(forecast_subscriber AS DOUBLE) AS forecast_subscriber,
           COUNT(*) OVER () AS n
    FROM subscriber_forecast
),
n AS (SELECT COUNT(*) AS r FROM subscriber_forecast),
m AS (SELECT range AS month FROM range(1, 13))
SELECT CAST(m.month AS INTEGER) AS month, p.forecast_date, p.forecast_subscriber,
       n.r AS plan_rows, n.r >= 11 AS usable
FROM m CROSS JOIN n
LEFT JOIN p ON p.k = CASE WHEN m.month < 12 THEN m.month ELSE n.r END
