-- with domain_profile
-- Sum of the profile rows' shares of hub internet subscribers per hub.
SELECT phub,
       SUM(md_perc_of_site) AS share_total,
       COUNT(*) AS domains,
       COUNT(*) FILTER (WHERE md_perc_of_site IS NULL) AS null_shares
FROM domain_profile
GROUP BY phub
