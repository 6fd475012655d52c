SELECT grp, a AS label, b AS pred, count(*) FILTER (label = a AND pred = b) AS n,
       100 * avg((pred = b)::INT) FILTER (label = a) AS pct
FROM (SELECT *, unnest([0, 0, 1, 1]) AS a, unnest([0, 1, 0, 1]) AS b FROM audited)
GROUP BY grp, a, b
