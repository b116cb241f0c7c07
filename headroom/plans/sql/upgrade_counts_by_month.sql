-- with _upgrade_steps
-- Network-wide rows taking each upgrade kind per month 1..17.
SELECT CAST(m.range AS INTEGER) AS month,
       COALESCE(SUM(u.t1), 0) AS t1_count,
       COALESCE(SUM(u.t34), 0) AS t34_count,
       COUNT(u.rid) AS domains
FROM range(1, 18) m
LEFT JOIN _upgrade_steps u ON u.month = m.range
GROUP BY m.range
