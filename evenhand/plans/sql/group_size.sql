SELECT grp, count(*) AS n FROM audited GROUP BY grp
