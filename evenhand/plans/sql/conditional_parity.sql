WITH controls AS (
    SELECT unnest(['agency_id', 'age', 'priors_count', 'c_charge_degree', 'all']) AS control,
           unnest([7, 11, 13, 14, 0]) AS left_out
), strata AS (
    SELECT grouping(agency_id, age, priors_count, c_charge_degree) AS left_out, count(*) AS n,
           count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
           sum(pred) FILTER (u) AS f_u, sum(pred) FILTER (p) AS f_p
    FROM audited
    GROUP BY CUBE (agency_id, age, priors_count, c_charge_degree)
    HAVING n_u > 0 AND n_p > 0
)
SELECT control, count(n) AS n_strata, coalesce(sum(n), 0)::BIGINT AS n_rows,
       100 * (sum(f_u) / sum(n_u) - sum(f_p) / sum(n_p)) AS pooled_gap_pp,
       100 * sum(n * (f_u / n_u - f_p / n_p)) / sum(n) AS within_gap_pp
FROM controls LEFT JOIN strata USING (left_out)
GROUP BY control
