WITH wide AS (
    SELECT avg(label) FILTER (u) / nullif(avg(label) FILTER (p), 0) AS impact,
           avg(label) FILTER (u) - avg(label) FILTER (p) AS parity,
           count(*) AS n_valid
    FROM valid
)
SELECT unnest(['disparate_impact_labels', 'statistical_parity_difference', 'mean_difference'])
           AS metric,
       unnest([impact, parity, parity]) AS value,
       unnest([1, 0, NULL])::DOUBLE AS ideal,
       unnest([round(impact, 12) > 0.8, round(parity, 12) BETWEEN -0.1 AND 0.1, NULL])
           AS acceptable,
       n_valid,
       (SELECT count(*) FROM audited) - n_valid AS n_invalid
FROM wide
