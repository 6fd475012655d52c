WITH windowed AS (
    SELECT *, filed_at > screened_at + INTERVAL 7 DAYS AS late,
           time_bucket(INTERVAL 7 DAYS, screened_at::DATE, DATE '1970-01-01')
               - unnest([0, 7, 14, 21]) AS window_start
    FROM audited WHERE screened_at IS NOT NULL
)
SELECT window_start, grp, count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS n_late,
       100 * avg(pred) FILTER (NOT late) AS predicted_pct,
       avg(decile_score) FILTER (NOT late) AS mean_score
FROM windowed
GROUP BY window_start, grp
