SELECT 100 * avg(1 - pred) FILTER (u) AS unprivileged_pct,
       100 * avg(1 - pred) FILTER (p) AS privileged_pct,
       unprivileged_pct - privileged_pct AS gap_pp
FROM audited WHERE label = 1
