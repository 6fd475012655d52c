SELECT 'equal_opportunity_difference' AS metric,
       avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1) AS value
FROM audited
