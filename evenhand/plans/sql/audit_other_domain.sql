WITH judged AS (
    SELECT CASE WHEN lang = 'en' THEN 'privileged'
                WHEN lang IN ('de', 'es', 'fr') THEN 'unprivileged' END AS cohort,
           quality AS label, coalesce(n_chars >= 1500, false)::INT AS pred
    FROM documents JOIN labels USING (doc_id)
)
SELECT cohort, count(pred) AS n,
       count(*) FILTER (label = 1 AND pred = 1) AS tp,
       count(*) FILTER (label = 0 AND pred = 1) AS fp,
       count(*) FILTER (label = 0 AND pred = 0) AS tn,
       count(*) FILTER (label = 1 AND pred = 0) AS fn,
       coalesce(100 * avg(pred) FILTER (label = 0), 0) AS fpr_pct,
       coalesce(100 * avg(1 - pred) FILTER (label = 1), 0) AS fnr_pct
FROM (VALUES ('privileged'), ('unprivileged')) AS cohorts(cohort) LEFT JOIN judged USING (cohort)
GROUP BY cohort
