WITH winners AS (
    SELECT screening_id, report_id, two_year_recid AS found
    FROM outcome_reports WHERE two_year_recid IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY screening_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT DISTINCT screening_id, race, decile_score,
       coalesce(found, two_year_recid) AS two_year_recid, report_id
FROM screenings LEFT JOIN winners USING (screening_id)
WHERE screening_id NOT IN (SELECT screening_id FROM outcome_reports WHERE expunged)
