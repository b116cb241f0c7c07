-- with first_upgrade_month
-- First-upgrade kinds per business region class.
SELECT CASE WHEN cbu IN ('GTA', 'ONT') THEN 'non_Atlantic' ELSE 'Atlantic' END AS region,
       COUNT(*) AS domains,
       COUNT(*) FILTER (WHERE first_kind = 'T1') AS t1_first,
       COUNT(*) FILTER (WHERE first_kind = 'T3/4') AS t34_first,
       COUNT(*) FILTER (WHERE first_month IS NULL) AS no_upgrade,
       AVG(first_month) AS mean_first_month
FROM first_upgrade_month
GROUP BY 1
