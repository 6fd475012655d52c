SELECT 'race' AS attribute, race AS grp, count(*) AS n,
       coalesce(race IN ('African-American', 'Caucasian'), false) AS audited
FROM screenings GROUP BY race
UNION ALL
SELECT 'sex', sex, count(*), coalesce(sex IN ('Male', 'Female'), false)
FROM screenings GROUP BY sex
