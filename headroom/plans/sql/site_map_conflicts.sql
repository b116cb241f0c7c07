-- Hosts listed under several hubs or more than once.
WITH per_host AS (
    SELECT cmts_name,
           list_sort(list_distinct(list(phub) FILTER (WHERE phub IS NOT NULL))) AS hubs,
           COUNT(*) AS site_rows,
           COUNT(DISTINCT phub) AS n_hubs
    FROM site_map
    GROUP BY cmts_name
),
distinct_rows AS (
    SELECT cmts_name, COUNT(*) AS distinct_rows
    FROM (SELECT DISTINCT cmts_name, phub, cbu, eng_region FROM site_map)
    GROUP BY cmts_name
)
SELECT p.cmts_name, coalesce(p.hubs, []) AS hubs, p.site_rows, d.distinct_rows
FROM per_host p JOIN distinct_rows d ON d.cmts_name = p.cmts_name
WHERE p.n_hubs > 1 OR p.site_rows > d.distinct_rows
