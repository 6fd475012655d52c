SELECT 'average_odds_difference' AS metric,
       (avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
        + avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0)) / 2 AS value
FROM audited
