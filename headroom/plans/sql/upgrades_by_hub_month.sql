-- with _upgrade_steps
-- Rows taking a T1 or T3/4 upgrade per hub and month.
SELECT phub, month, SUM(t1) AS t1_count, SUM(t34) AS t34_count, COUNT(*) AS domains
FROM _upgrade_steps
GROUP BY phub, month
