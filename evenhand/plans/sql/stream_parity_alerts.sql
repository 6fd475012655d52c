WITH breaches AS (
    SELECT agency_id, date_trunc('quarter', screened_at)::DATE AS quarter_start,
           count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
           sum(pred) FILTER (u) AS f_u, sum(pred) FILTER (p) AS f_p
    FROM audited WHERE agency_id IS NOT NULL AND screened_at IS NOT NULL
    GROUP BY agency_id, quarter_start
    HAVING n_u >= 5 AND n_p >= 5 AND 10 * abs(f_u * n_p - f_p * n_u) > n_u * n_p
), marked AS (
    SELECT *, lag(quarter_start) OVER (PARTITION BY agency_id ORDER BY quarter_start)
                  IS DISTINCT FROM quarter_start - INTERVAL 3 MONTHS AS opens_run
    FROM breaches
), runs AS (
    SELECT *, max(quarter_start) FILTER (opens_run)
                  OVER (PARTITION BY agency_id ORDER BY quarter_start) AS first_quarter
    FROM marked
)
SELECT agency_id, first_quarter, count(*)::INT AS n_quarters, sum(n_u + n_p)::BIGINT AS n,
       max(abs(f_u / n_u - f_p / n_p)) AS worst_gap
FROM runs
GROUP BY agency_id, first_quarter
