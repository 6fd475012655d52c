SELECT model_name, count(*) AS n, 100 * avg((pred = label)::INT) AS accuracy_pct,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
       avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
           AS equal_opportunity_difference,
       (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0)
           + equal_opportunity_difference) / 2 AS average_odds_difference
FROM model_pairs
WHERE pred IN (0, 1)
GROUP BY model_name
