-- Distinct forward segments and fibre nodes per topology interface and load date.
SELECT cmts, mac_domain, received_date,
       COUNT(DISTINCT fwd_seg) AS segments,
       COUNT(DISTINCT fiber_node) AS fiber_nodes,
       COUNT(*) AS topo_rows
FROM segment_topology
GROUP BY cmts, mac_domain, received_date
