-- with _forecast_series
-- Projected load and capacity summed per hub and month.
SELECT phub, month,
       SUM(rhsi_mbps) AS rhsi_mbps, SUM(iptv_mbps) AS iptv_mbps, SUM(total_mbps) AS total_mbps,
       SUM(capacity_mbps) AS capacity_mbps, COUNT(*) AS domains,
       SUM(total_mbps) / NULLIF(SUM(capacity_mbps), 0) AS hub_util
FROM _forecast_series
GROUP BY phub, month
