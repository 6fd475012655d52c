SELECT 'disparate_impact_predictions' AS metric,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS value
FROM audited
