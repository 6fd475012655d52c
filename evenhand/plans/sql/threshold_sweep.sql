WITH decided AS (
    SELECT threshold::INT AS threshold, u, p, label,
           CASE WHEN u OR p THEN coalesce(decile_score >= threshold, false)::INT END AS pred
    FROM range(1, 11) AS cuts(threshold) LEFT JOIN audited ON true
)
SELECT threshold, 100 * avg(pred) AS predicted_pct,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
       100 * (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0))
           AS fpr_gap_pp,
       100 * (avg(pred) FILTER (p AND label = 1) - avg(pred) FILTER (u AND label = 1))
           AS fnr_gap_pp,
       100 * avg((pred = label)::INT) FILTER (label IN (0, 1)) AS accuracy_pct
FROM decided
GROUP BY threshold
