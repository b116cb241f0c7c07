-- with capacity_snapshot
-- Interfaces whose current load exceeds 75% of capacity, with their headroom.
WITH i AS (
    SELECT cmts_host_name, cmts_md_if_index, any_value(mac_domain) AS mac_domain,
           any_value(total_ds_capacity_mbps) AS cap, any_value(current_md_util_mbps) AS util,
           MAX(ct_fwd_seg_in_md) AS segments
    FROM capacity_snapshot
    GROUP BY cmts_host_name, cmts_md_if_index
)
SELECT cmts_host_name, cmts_md_if_index, mac_domain, util / NULLIF(cap, 0) AS utilisation,
       0.75 * cap - util AS headroom_mbps, segments
FROM i
WHERE util / NULLIF(cap, 0) > 0.75
