WITH wide AS (
    SELECT avg(positive) FILTER (u) / nullif(avg(positive) FILTER (p), 0)
               AS disparate_impact_labels,
           avg(positive) FILTER (u) - avg(positive) FILTER (p) AS statistical_parity_difference,
           statistical_parity_difference AS mean_difference,
           avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
           avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
               AS equal_opportunity_difference,
           100 * (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0))
               AS fpr_gap_pp,
           -100 * equal_opportunity_difference AS fnr_gap_pp,
           (equal_opportunity_difference + fpr_gap_pp / 100) / 2 AS average_odds_difference
    FROM audited
)
SELECT metric, value FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
