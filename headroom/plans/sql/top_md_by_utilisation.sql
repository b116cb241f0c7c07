-- with capacity_snapshot
-- The 100 most utilised interfaces, ranked.
WITH i AS (
    SELECT DISTINCT cmts_host_name, cmts_md_if_index, mac_domain,
           current_md_util_mbps / NULLIF(total_ds_capacity_mbps, 0) AS utilisation, total_ds_capacity_mbps
    FROM capacity_snapshot
),
r AS (
    SELECT row_number() OVER (ORDER BY utilisation DESC, cmts_host_name, cmts_md_if_index) AS rank, *
    FROM i WHERE utilisation IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, cmts_host_name, cmts_md_if_index, mac_domain, utilisation, total_ds_capacity_mbps
FROM r WHERE rank <= 100
