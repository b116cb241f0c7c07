-- with upgrades_by_hub_month
-- Upgrades per hub and month times their unit prices.
SELECT phub, month, t1_count, t34_count, t1_count * t1.unit_cost AS t1_cost, t34_count * t34.unit_cost AS t34_cost,
       t1_count * t1.unit_cost + t34_count * t34.unit_cost AS total_cost
FROM upgrades_by_hub_month
LEFT JOIN upgrade_cost t1 ON t1.upgrade = 'T1'
LEFT JOIN upgrade_cost t34 ON t34.upgrade = 'T3/4'
