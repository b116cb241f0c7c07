-- Directory of host interfaces with label, region, feeds holding them and shared labels.
WITH u AS (SELECT DISTINCT cmts_host_name AS host, cmts_md_if_index AS if_index FROM modem_usage
           WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL),
     c AS (SELECT DISTINCT cmts_host_name AS host, cmts_md_if_index AS if_index FROM channel_util
           WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL),
     t AS (SELECT DISTINCT cmts AS host, mac_domain AS if_index FROM segment_topology
           WHERE cmts IS NOT NULL AND mac_domain IS NOT NULL),
     a AS (SELECT host, if_index FROM u UNION SELECT host, if_index FROM c UNION SELECT host, if_index FROM t),
     l AS (SELECT a.host, a.if_index, 'md' || right(CAST(a.if_index AS VARCHAR), 2) AS mac_domain FROM a)
SELECT l.host, l.if_index, l.mac_domain,
       regexp_extract(l.host, '[.]([^.]*)$', 1) AS region,
       EXISTS (SELECT 1 FROM u WHERE u.host = l.host AND u.if_index = l.if_index) AS in_usage,
       EXISTS (SELECT 1 FROM c WHERE c.host = l.host AND c.if_index = l.if_index) AS in_capacity,
       EXISTS (SELECT 1 FROM t WHERE t.host = l.host AND t.if_index = l.if_index) AS in_topology,
       COUNT(*) OVER (PARTITION BY l.host, l.mac_domain) > 1 AS label_shared
FROM l
