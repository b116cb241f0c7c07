-- with domain_baseline
-- Subscriber allocation groups with their shares, the plan value of each of
-- the twelve months (rows 1..11, then the last row) and the added subscribers
-- and Mbps, hubless groups dropped after the shares are taken.
WITH g AS (
    SELECT phub, cmts_host_name, mac_domain,
           CAST(round(CAST(CAST(SUM(CAST(total_rhsi_only_subs_ium AS DOUBLE)) + SUM(CAST(iptv_subs_per_md AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS total_subs,
           MAX(iptv_throughput_by_phub) AS rate
    FROM domain_baseline
    GROUP BY phub, cmts_host_name, mac_domain
),
s AS (
    SELECT *,
           CAST(round(CAST(CAST(100 * total_subs / NULLIF((SELECT SUM(total_subs) FROM g), 0) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS share
    FROM g
),
plan AS (
    SELECT row_number() OVER (ORDER BY forecast_date NULLS LAST, forecast_subscriber) AS k,
           CAST(forecast_subscriber AS DOUBLE) AS v,
           COUNT(*) OVER () AS n
    FROM subscriber_forecast
),
pm AS (
    SELECT m.range AS month, p.v
    FROM range(1, 13) m
    JOIN plan p ON p.k = CASE WHEN m.range < 12 THEN m.range ELSE p.n END
),
adds AS (
    SELECT s.phub, s.cmts_host_name, s.mac_domain, pm.month, s.share, s.rate,
           CAST(round(CAST(CAST(s.share * pm.v / 100 AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS add_subs
    FROM s CROSS JOIN pm
    WHERE s.phub <> 'N/A'
)
SELECT phub, cmts_host_name, mac_domain, CAST(month AS INTEGER) AS month,
       share AS total_subs_per_network,
       add_subs AS add_sub_per_phub,
       rate AS utilization_per_macdomain,
       CAST(round(CAST(CAST(add_subs * rate AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS add_mbps_approx
FROM adds
