-- with hub_growth_rates
-- Per hub: growth factor, T1/T3-4/T5 trigger utilisations and the network mean rate.
SELECT phub,
       1 + down_grow_rate AS cmgr,
       0.75 / NULLIF(power(1 + down_grow_rate, 3), 0) AS t1_trigger,
       0.75 / NULLIF(power(1 + down_grow_rate, 6), 0) AS t3_4_trigger,
       0.75 / NULLIF(power(1 + down_grow_rate, 6), 0) + 0.01 AS t5_trigger,
       (SELECT AVG(down_grow_rate) FROM hub_growth_rates) AS network_mean_rate
FROM hub_growth_rates
