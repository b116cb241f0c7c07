-- with hub_growth_rates
-- Largest hub growth rate per business region class.
SELECT CASE WHEN s.cbu IN ('GTA', 'ONT') THEN 'non_Atlantic' ELSE 'Atlantic' END AS region,
       MAX(g.down_grow_rate) AS max_down_growth_rate,
       MAX(g.up_grow_rate) AS max_up_growth_rate
FROM hub_growth_rates g
JOIN (SELECT DISTINCT cbu, phub FROM site_map) s ON g.phub = s.phub
GROUP BY 1
