-- Each month is audited afresh from the rows filed by its end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', filed_at)::DATE AS month_start,
           month_start + INTERVAL 1 MONTH AS month_end
    FROM (SELECT filed_at FROM screenings UNION SELECT filed_at FROM outcome_reports)
), reported AS (
    SELECT month_start, screening_id, bool_or(expunged) AS erased,
           last(two_year_recid ORDER BY reported_at, report_id)
               FILTER (two_year_recid IN (0, 1)) AS found
    FROM months JOIN outcome_reports ON filed_at < month_end
    GROUP BY ALL
), standing AS (
    SELECT DISTINCT month_start, screening_id, grp, pred, coalesce(found, two_year_recid) AS outcome
    FROM months JOIN audited ON filed_at < month_end
    LEFT JOIN reported USING (month_start, screening_id)
    WHERE erased IS NOT TRUE
)
SELECT month_start, grp,
       count(*) FILTER (outcome = 1 AND pred = 1) AS tp,
       count(*) FILTER (outcome = 0 AND pred = 1) AS fp,
       count(*) FILTER (outcome = 0 AND pred = 0) AS tn,
       count(*) FILTER (outcome = 1 AND pred = 0) AS fn,
       count(screening_id) - tp - fp - tn - fn AS n_unknown,
       coalesce(100 * fp / nullif(fp + tn, 0), 0) AS fpr_pct,
       coalesce(100 * fn / nullif(fn + tp, 0), 0) AS fnr_pct
FROM (SELECT month_start, unnest(['African-American', 'Caucasian']) AS grp FROM months)
LEFT JOIN standing USING (month_start, grp)
GROUP BY month_start, grp
