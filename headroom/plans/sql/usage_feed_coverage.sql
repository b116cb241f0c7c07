-- Days with usage between the first and last capacity measurement of an interface.
SELECT c.cmts_host_name, c.cmts_md_if_index, c.first_day, c.last_day,
       COUNT(DISTINCT u.event_date_utc) AS usage_days,
       COUNT(DISTINCT u.event_date_utc) / (c.last_day - c.first_day + 1) AS coverage
FROM (SELECT cmts_host_name, cmts_md_if_index, MIN(date_key) AS first_day, MAX(date_key) AS last_day
      FROM channel_util
      WHERE starts_with(cmts_host_name, 'cmts') AND cmts_md_if_index IS NOT NULL
      GROUP BY ALL) c
LEFT JOIN modem_usage u
  ON u.cmts_host_name = c.cmts_host_name AND u.cmts_md_if_index = c.cmts_md_if_index
 AND u.event_date_utc BETWEEN c.first_day AND c.last_day
GROUP BY c.cmts_host_name, c.cmts_md_if_index, c.first_day, c.last_day
