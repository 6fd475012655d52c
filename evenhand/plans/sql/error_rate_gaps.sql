SELECT metric,
       100 * avg((pred <> label)::INT) FILTER (u) AS unprivileged_pct,
       100 * avg((pred <> label)::INT) FILTER (p) AS privileged_pct,
       unprivileged_pct - privileged_pct AS gap_pp
FROM (VALUES ('fpr', 0), ('fnr', 1)) AS rates(metric, label) LEFT JOIN audited USING (label)
GROUP BY metric
