SELECT grp, label, decile_score AS bin_start, count(*) AS n,
       decile_score >= 5 AS at_or_above_threshold
FROM audited
WHERE label IN (0, 1) AND decile_score IS NOT NULL
GROUP BY grp, label, decile_score
