SELECT grp, label, count(*) AS n, quantile_cont(decile_score, 0.25) AS q1,
       quantile_cont(decile_score, 0.5) AS median, quantile_cont(decile_score, 0.75) AS q3
FROM audited
WHERE label IN (0, 1) AND decile_score IS NOT NULL
GROUP BY grp, label
