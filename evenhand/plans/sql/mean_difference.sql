SELECT 'mean_difference' AS metric, avg(positive) FILTER (u) - avg(positive) FILTER (p) AS value
FROM audited
