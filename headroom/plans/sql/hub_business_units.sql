-- Distinct (unit, hub) pairs with region class and the hub's number of units.
WITH pairs AS (SELECT DISTINCT cbu, phub FROM site_map),
     units AS (SELECT phub, COUNT(DISTINCT cbu) AS units_of_hub FROM site_map GROUP BY phub)
SELECT p.cbu, p.phub,
       CASE WHEN p.cbu IN ('GTA', 'ONT') THEN 'non_Atlantic' ELSE 'Atlantic' END AS region,
       u.units_of_hub
FROM pairs p JOIN units u ON u.phub IS NOT DISTINCT FROM p.phub
