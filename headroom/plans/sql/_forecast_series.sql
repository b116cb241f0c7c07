-- with domain_baseline
-- with _allocation
-- Internet, TV and total series of every baseline row with a known hub,
-- built month by month; rid identifies the baseline row.
WITH RECURSIVE b AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM domain_baseline WHERE phub <> 'N/A'
),
r(rid, month, rv, tv) AS (
    SELECT rid, 0, current_md_rhsi_only_mbps, md_iptv_sub_impact_mbps FROM b
    UNION ALL
    SELECT r.rid, r.month + 1,
           r.rv * b.regional_rhsi_cmgr,
           r.tv + CAST(round(CAST(CAST(b.md_perc_of_site * a.add_mbps_approx AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE)
                + CASE WHEN r.month + 1 >= 5 THEN 1 ELSE 0 END
    FROM r
    JOIN b ON b.rid = r.rid
    JOIN _allocation a
      ON a.phub = b.phub AND a.cmts_host_name = b.cmts_host_name AND a.mac_domain = b.mac_domain
     AND a.month = LEAST(r.month + 1, 12)
    WHERE r.month < 17
)
SELECT b.rid, b.phub, b.cbu, b.eng_region, b.cmts_name, b.cmts_md_if_index, b.topo_mac_domain, b.mac_domain,
       b.total_ds_capacity_in_mbps_scqam_ofdm AS capacity_mbps, b.current_ct_fwds_in_md AS segments,
       CAST(r.month AS INTEGER) AS month, r.rv AS rhsi_mbps, r.tv AS iptv_mbps, r.rv + r.tv AS total_mbps
FROM r JOIN b ON b.rid = r.rid
