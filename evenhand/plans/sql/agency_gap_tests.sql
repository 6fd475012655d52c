-- The normal tail is Craig's integral over a quarter turn, taken by the midpoint rule.
WITH tested AS (
    SELECT agency_id, count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
           100 * (avg(pred) FILTER (u) - avg(pred) FILTER (p)) AS fpr_gap_pp,
           fpr_gap_pp / 100 / sqrt(avg(pred) * (1 - avg(pred)) * (1 / n_u + 1 / n_p)) AS z
    FROM audited WHERE label = 0 AND agency_id IS NOT NULL
    GROUP BY agency_id HAVING n_u > 0 AND n_p > 0 AND min(pred) < max(pred)
), tails AS (
    SELECT *, greatest(1e-9, list_avg(
        [exp(-z * z / 2 / pow(sin(pi() * (i + 0.5) / 100000), 2)) FOR i IN range(50000)]
    )) AS p_value
    FROM tested
), ranked AS (
    SELECT *, p_value * count(*) OVER () / row_number() OVER (ORDER BY p_value) AS scaled FROM tails
)
SELECT * EXCLUDE scaled, min(scaled) OVER (ORDER BY p_value DESC) AS q_value FROM ranked
