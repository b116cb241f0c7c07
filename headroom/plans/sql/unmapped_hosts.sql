-- Hosts with usage or capacity rows but no site entry.
WITH u AS (SELECT cmts_host_name AS host, COUNT(*) AS n FROM modem_usage WHERE cmts_host_name IS NOT NULL GROUP BY 1),
     c AS (SELECT cmts_host_name AS host, COUNT(*) AS n FROM channel_util WHERE cmts_host_name IS NOT NULL GROUP BY 1),
     h AS (SELECT host FROM u UNION SELECT host FROM c)
SELECT h.host, coalesce(u.n, 0) AS usage_rows, coalesce(c.n, 0) AS capacity_rows
FROM h
LEFT JOIN u ON u.host = h.host
LEFT JOIN c ON c.host = h.host
WHERE h.host NOT IN (SELECT cmts_name FROM site_map WHERE cmts_name IS NOT NULL)
