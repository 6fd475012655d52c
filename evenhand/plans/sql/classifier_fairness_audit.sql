WITH oriented AS (
    SELECT positive_label, u, p, (label = positive_label)::INT AS label,
           (pred = positive_label)::INT AS pred
    FROM (VALUES (0), (1)) AS classes(positive_label) LEFT JOIN valid ON true
), wide AS (
    SELECT positive_label,
           avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
           avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
               AS equal_opportunity_difference,
           (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0)
               + equal_opportunity_difference) / 2 AS average_odds_difference
    FROM oriented
    GROUP BY positive_label
)
SELECT positive_label, metric, value
FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE positive_label)))
