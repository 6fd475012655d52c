WITH winners AS (
    SELECT screening_id, two_year_recid AS found
    FROM outcome_reports WHERE two_year_recid IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY screening_id ORDER BY reported_at DESC, report_id DESC) = 1
), fates AS (
    SELECT DISTINCT screening_id, grp,
           CASE WHEN screening_id IN (SELECT screening_id FROM outcome_reports WHERE expunged)
                THEN 'erased'
                WHEN found IS NULL THEN 'unrevised'
                WHEN found = label THEN 'confirmed'
                WHEN label = 0 THEN 'turned positive'
                WHEN label = 1 THEN 'turned negative'
                ELSE 'filled in' END AS fate
    FROM audited LEFT JOIN winners USING (screening_id)
)
SELECT grp, count(*) AS n,
       count(*) FILTER (fate = 'erased') AS n_erased,
       count(*) FILTER (fate = 'unrevised') AS n_unrevised,
       count(*) FILTER (fate = 'confirmed') AS n_confirmed,
       count(*) FILTER (fate = 'filled in') AS n_filled_in,
       count(*) FILTER (fate = 'turned positive') AS n_turned_positive,
       count(*) FILTER (fate = 'turned negative') AS n_turned_negative
FROM fates
GROUP BY grp
