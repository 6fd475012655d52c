WITH kept AS (
    SELECT race = 'African-American' AS u, race = 'Caucasian' AS p, two_year_recid AS label,
           coalesce(decile_score >= 5, false)::INT AS pred
    FROM export_records
    WHERE sex IN ('Male', 'Female') AND two_year_recid IN (0, 1) AND age IS NOT NULL
      AND juv_fel_count IS NOT NULL AND juv_misd_count IS NOT NULL
      AND juv_other_count IS NOT NULL AND priors_count IS NOT NULL
), wide AS (
    SELECT avg(label) FILTER (u) / nullif(avg(label) FILTER (p), 0) AS disparate_impact_labels,
           avg(label) FILTER (u) - avg(label) FILTER (p) AS statistical_parity_difference,
           statistical_parity_difference AS mean_difference,
           avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
           avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
               AS equal_opportunity_difference,
           100 * (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0))
               AS fpr_gap_pp,
           -100 * equal_opportunity_difference AS fnr_gap_pp,
           (equal_opportunity_difference + fpr_gap_pp / 100) / 2 AS average_odds_difference
    FROM kept
)
SELECT metric, value FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
