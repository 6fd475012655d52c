SELECT grp, avg(decile_score) AS mean_score FROM audited GROUP BY grp
