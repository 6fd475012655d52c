WITH decided AS (
    SELECT grp, label, unnest(['common', 'local']) AS policy,
           unnest([pred, coalesce(decile_score >= coalesce(local_threshold, 5), false)::INT])
               AS pred
    FROM audited LEFT JOIN agencies USING (agency_id)
)
SELECT policy, grp, count(*) AS n, count(*) FILTER (pred = 1) AS n_flagged,
       100 * avg(pred) FILTER (label = 0) AS fpr_pct,
       100 * avg(1 - pred) FILTER (label = 1) AS fnr_pct
FROM decided
GROUP BY policy, grp
