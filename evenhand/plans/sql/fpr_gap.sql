SELECT 100 * avg(pred) FILTER (u) AS unprivileged_pct,
       100 * avg(pred) FILTER (p) AS privileged_pct,
       unprivileged_pct - privileged_pct AS gap_pp
FROM audited WHERE label = 0
