WITH dated AS (
    SELECT agency_id, date_trunc('month', screened_at)::DATE AS own_month, u, p, label, pred
    FROM audited WHERE agency_id IS NOT NULL AND screened_at IS NOT NULL
), spans AS (
    SELECT agency_id, own_month AS month_start, unnest([0, 11]) AS reach
    FROM (SELECT DISTINCT agency_id, own_month FROM dated)
), measured AS (
    SELECT agency_id, month_start, reach, count(*) AS n,
           avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS impact_ratio,
           100 * (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0))
               AS fpr_gap_pp
    FROM spans JOIN dated USING (agency_id)
    WHERE date_diff('month', own_month, month_start) BETWEEN 0 AND reach
    GROUP BY agency_id, month_start, reach
)
SELECT agency_id, month_start, m.n, m.impact_ratio, m.fpr_gap_pp,
       y.n AS n_12m, y.impact_ratio AS impact_ratio_12m, y.fpr_gap_pp AS fpr_gap_pp_12m
FROM measured m JOIN measured y USING (agency_id, month_start)
WHERE m.reach = 0 AND y.reach = 11
