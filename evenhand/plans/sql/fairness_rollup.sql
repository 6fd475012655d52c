SELECT CASE grouping(district, agency_id) WHEN 0 THEN 'agency' WHEN 1 THEN 'district' ELSE 'all' END
           AS level,
       district, agency_id, count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
       100 * (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0))
           AS fpr_gap_pp,
       100 * (avg(pred) FILTER (p AND label = 1) - avg(pred) FILTER (u AND label = 1))
           AS fnr_gap_pp
FROM audited LEFT JOIN agencies USING (agency_id)
GROUP BY ROLLUP (district, agency_id)
