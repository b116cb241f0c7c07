-- with domain_baseline
-- with past_upgrade_relief
-- Every past growth ratio of a hub tried on each of its MAC domains.
WITH l AS (
    SELECT cmts_host_name AS host, cmts_md_if_index AS md, year(month) * 12 + month(month) AS n, MAX(internet_ds_bps) AS load
    FROM load_history WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT s.phub, b.n - a.n AS k, CAST(b.load AS DOUBLE) / a.load AS r
    FROM l a
    JOIN l b ON b.host = a.host AND b.md = a.md AND b.n BETWEEN a.n + 1 AND a.n + 17
    JOIN (SELECT DISTINCT cmts_name, phub FROM site_map) s ON s.cmts_name = a.host
    WHERE a.load > 0 AND b.load IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM past_upgrade_relief u
        WHERE u.cmts_host_name = a.host AND u.cmts_md_if_index = a.md AND year(u.month) * 12 + month(u.month) BETWEEN a.n + 1 AND b.n
    )
),
d AS (
    SELECT ROW_NUMBER() OVER () AS id, phub, cbu, eng_region, cmts_name, cmts_md_if_index, topo_mac_domain, mac_domain,
           current_md_rhsi_only_mbps AS internet, md_iptv_sub_impact_mbps AS tv, total_ds_capacity_in_mbps_scqam_ofdm AS capacity
    FROM domain_baseline WHERE phub IS DISTINCT FROM 'N/A'
)
SELECT d.phub, d.cbu, d.eng_region, d.cmts_name, d.cmts_md_if_index, d.topo_mac_domain, d.mac_domain, CAST(m.k AS INTEGER) AS month,
       COUNT(s.r) AS ratios, AVG(CAST((d.internet * s.r + d.tv) / NULLIF(d.capacity, 0) > 0.75 AS INTEGER)) AS chance
FROM d
CROSS JOIN (SELECT UNNEST(range(1, 18)) AS k) m
LEFT JOIN spans s ON s.phub IS NOT DISTINCT FROM d.phub AND s.k = m.k
GROUP BY d.id, d.phub, d.cbu, d.eng_region, d.cmts_name, d.cmts_md_if_index, d.topo_mac_domain, d.mac_domain, m.k
