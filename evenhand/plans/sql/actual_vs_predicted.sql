SELECT grp, 100 * avg(positive) AS actual_pct, 100 * avg(pred) AS predicted_pct
FROM audited GROUP BY grp
