-- The screenings of the two audited groups, with their roles under short names.
SELECT *,
       race AS grp,
       race = 'African-American' AS u,
       race = 'Caucasian' AS p,
       two_year_recid AS label,
       coalesce(two_year_recid = 1, false)::INT AS positive,
       coalesce(decile_score >= 5, false)::INT AS pred
FROM screenings
WHERE race IN ('African-American', 'Caucasian')
