SELECT grp, coalesce(100 * avg(1 - pred) FILTER (label = 1), 0) AS fnr_pct FROM audited GROUP BY grp
