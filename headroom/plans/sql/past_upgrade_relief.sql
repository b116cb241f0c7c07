-- Months in which an interface's load fell to 70% or less, by self joins on the archive.
WITH l AS (
    SELECT cmts_host_name AS host, cmts_md_if_index AS md, month, year(month) * 12 + month(month) AS n, MAX(internet_ds_bps) AS load
    FROM load_history WHERE cmts_host_name IS NOT NULL AND cmts_md_if_index IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT a.host, a.md, a.month, a.n,
           AVG(b.load) FILTER (b.n BETWEEN a.n - 3 AND a.n - 1) / 1e6 AS was,
           AVG(b.load) FILTER (b.n BETWEEN a.n AND a.n + 2) / 1e6 AS now
    FROM l a JOIN l b USING (host, md)
    GROUP BY ALL
),
s AS (SELECT *, now / NULLIF(was, 0) AS relief FROM r)
SELECT host AS cmts_host_name, md AS cmts_md_if_index, month, was AS before_mbps, now AS after_mbps, relief,
       CAST((SELECT MIN(l.n) FROM l WHERE l.host = s.host AND l.md = s.md AND l.n > s.n AND l.load / 1e6 >= s.was) - n AS INTEGER) AS months_gained
FROM s
WHERE relief <= 0.7 AND NOT EXISTS (
    SELECT 1 FROM s o WHERE o.host = s.host AND o.md = s.md AND abs(o.n - s.n) <= 2 AND (o.relief < s.relief OR (o.relief = s.relief AND o.n < s.n))
)
