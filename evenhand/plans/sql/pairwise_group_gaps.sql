WITH listed AS (
    SELECT unnest(['race', 'sex']) AS attribute, unnest([race, sex]) AS grp,
           two_year_recid AS label, coalesce(decile_score >= 5, false)::INT AS pred
    FROM screenings
), rates AS (
    SELECT attribute, grp, count(*) AS n, avg(pred) AS share,
           100 * avg(pred) FILTER (label = 0) AS fpr, 100 * avg(1 - pred) FILTER (label = 1) AS fnr
    FROM listed WHERE grp IS NOT NULL GROUP BY attribute, grp HAVING n >= 30
)
SELECT attribute, u.grp AS grp_u, p.grp AS grp_p, u.n AS n_u, p.n AS n_p,
       u.share / nullif(p.share, 0) AS disparate_impact_predictions,
       round(disparate_impact_predictions, 12) > 0.8 AS acceptable,
       u.fpr - p.fpr AS fpr_gap_pp, u.fnr - p.fnr AS fnr_gap_pp
FROM rates u JOIN rates p USING (attribute)
WHERE u.grp <> p.grp
