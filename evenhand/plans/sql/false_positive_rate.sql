SELECT grp, coalesce(100 * avg(pred) FILTER (label = 0), 0) AS fpr_pct FROM audited GROUP BY grp
