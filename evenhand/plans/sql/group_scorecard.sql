SELECT grp,
       coalesce(100 * avg(pred) FILTER (label = 0), 0) AS fpr_pct,
       coalesce(100 * avg(1 - pred) FILTER (label = 1), 0) AS fnr_pct,
       100 * avg(pred) AS predicted_pct, avg(decile_score) AS mean_score, count(*) AS n
FROM audited
GROUP BY grp
