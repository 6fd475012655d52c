SELECT 'disparate_impact_labels' AS metric,
       avg(positive) FILTER (u) / nullif(avg(positive) FILTER (p), 0) AS value
FROM audited
