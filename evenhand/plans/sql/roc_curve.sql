SELECT DISTINCT grp, raw_score + 0 AS cut_score,
       (sum(label) OVER downward)::BIGINT AS tp, (sum(1 - label) OVER downward)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (PARTITION BY grp), 0) AS tpr,
       fp / nullif(sum(1 - label) OVER (PARTITION BY grp), 0) AS fpr
FROM audited
WHERE label IN (0, 1) AND isfinite(raw_score)
WINDOW downward AS (PARTITION BY grp ORDER BY raw_score DESC)
