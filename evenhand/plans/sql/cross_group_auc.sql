-- The rank-sum form of the area: ties share their mean rank.
WITH scores AS (
    SELECT * FROM (
        SELECT grp, label, unnest(['decile_score', 'raw_score']) AS name,
               unnest([decile_score, raw_score]) AS score
        FROM audited
    ) WHERE isfinite(score)
), races(grp) AS (
    VALUES ('African-American'), ('Caucasian')
), comparisons AS (
    SELECT unnest(['decile_score', 'raw_score']) AS score_name,
           a.grp AS positive_grp, b.grp AS negative_grp
    FROM races a, races b
), ranked AS (
    SELECT comparisons.*, label, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM comparisons LEFT JOIN scores
      ON name = score_name
     AND grp = CASE label WHEN 1 THEN positive_grp WHEN 0 THEN negative_grp END
    WINDOW upward AS (PARTITION BY score_name, positive_grp, negative_grp ORDER BY score)
)
SELECT score_name, positive_grp, negative_grp,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY score_name, positive_grp, negative_grp
