WITH kept AS (
    SELECT 'race' AS attribute, race AS grp, label AS seen FROM audited
    UNION ALL
    SELECT 'sex', sex, label FROM audited WHERE sex IN ('Male', 'Female')
)
SELECT attribute, grp, label, count(*) FILTER (seen = label) AS n, 100 * n / count(*) AS pct
FROM (SELECT *, unnest([0, 1]) AS label FROM kept WHERE seen IN (0, 1))
GROUP BY attribute, grp, label
