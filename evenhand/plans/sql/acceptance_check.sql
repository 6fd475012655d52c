SELECT agency_id, basis,
       avg(hit) FILTER (u) / nullif(avg(hit) FILTER (p), 0) AS impact_ratio,
       avg(hit) FILTER (u) - avg(hit) FILTER (p) AS parity_difference,
       round(impact_ratio, 12) > 0.8 AS ratio_ok,
       ratio_ok AND round(impact_ratio, 12) < 1.25 AS ratio_ok_two_sided,
       round(parity_difference, 12) BETWEEN -0.1 AND 0.1 AS difference_ok
FROM (
    SELECT *, unnest(['labels', 'predictions']) AS basis, unnest([positive, pred]) AS hit
    FROM audited WHERE agency_id IS NOT NULL
)
GROUP BY agency_id, basis
