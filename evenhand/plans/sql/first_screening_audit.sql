WITH visits AS (
    SELECT race AS grp, person_id, two_year_recid AS label,
           coalesce(decile_score >= 5, false)::INT AS pred,
           if(row_number() OVER person = 1, 'first', 'later') AS visit
    FROM (SELECT DISTINCT * FROM screenings WHERE person_id IS NOT NULL)
    WINDOW person AS (PARTITION BY person_id ORDER BY screened_at NULLS LAST, screening_id)
)
SELECT grp, visit, count(*) AS n, count(DISTINCT person_id) AS n_persons,
       100 * avg(pred) AS predicted_pct,
       100 * avg(pred) FILTER (label = 0) AS fpr_pct,
       100 * avg(1 - pred) FILTER (label = 1) AS fnr_pct
FROM visits
WHERE grp IN ('African-American', 'Caucasian')
GROUP BY grp, visit
