SELECT count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
       avg(positive) FILTER (u) / nullif(avg(positive) FILTER (p), 0) AS disparate_impact_labels,
       avg(positive) FILTER (u) - avg(positive) FILTER (p) AS statistical_parity_difference,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
       avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
           AS equal_opportunity_difference,
       (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0)
           + equal_opportunity_difference) / 2 AS average_odds_difference
FROM (SELECT DISTINCT * FROM audited)
