-- with domain_baseline
-- Internet-only load of every baseline row compounded month by month.
WITH RECURSIVE b AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM domain_baseline
),
r(rid, month, v) AS (
    SELECT rid, 0, current_md_rhsi_only_mbps FROM b
    UNION ALL
    SELECT r.rid, r.month + 1, r.v * b.regional_rhsi_cmgr
    FROM r JOIN b ON b.rid = r.rid
    WHERE r.month < 17
)
SELECT b.phub, b.cbu, b.eng_region, b.cmts_name, b.cmts_md_if_index, b.topo_mac_domain, b.mac_domain,
       CAST(r.month AS INTEGER) AS month, r.v AS rhsi_mbps
FROM r JOIN b ON b.rid = r.rid
