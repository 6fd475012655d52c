WITH winners AS (
    SELECT screening_id, two_year_recid AS found
    FROM outcome_reports WHERE two_year_recid IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY screening_id ORDER BY reported_at DESC, report_id DESC) = 1
), standing AS (
    SELECT DISTINCT screening_id, grp, pred, coalesce(found, two_year_recid) AS label
    FROM audited LEFT JOIN winners USING (screening_id)
    WHERE screening_id NOT IN (SELECT screening_id FROM outcome_reports WHERE expunged)
)
SELECT grp,
       count(*) FILTER (label = 1 AND pred = 1) AS tp,
       count(*) FILTER (label = 0 AND pred = 1) AS fp,
       count(*) FILTER (label = 0 AND pred = 0) AS tn,
       count(*) FILTER (label = 1 AND pred = 0) AS fn,
       count(*) - tp - fp - tn - fn AS n_unknown
FROM standing
GROUP BY grp
