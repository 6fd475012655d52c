SELECT grp, 100 * avg(positive) AS actual_pct FROM audited GROUP BY grp
