WITH options AS (
    SELECT agency_id, u, threshold,
           count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
           count(*) FILTER (label = 1 AND decile_score >= threshold) AS tp,
           count(*) FILTER (label = 0 AND decile_score >= threshold) AS fp,
           count(*) FILTER (label = pred) AS right_at_5
    FROM (SELECT *, unnest(range(1, 12))::INT AS threshold FROM audited)
    GROUP BY agency_id, u, threshold HAVING pos > 0 AND neg > 0
)
SELECT agency_id, a.threshold AS threshold_u, b.threshold AS threshold_p,
       a.pos + a.neg + b.pos + b.neg AS n,
       a.tp + a.neg - a.fp + b.tp + b.neg - b.fp AS n_correct,
       a.right_at_5 + b.right_at_5 AS n_correct_at_5
FROM options a JOIN options b USING (agency_id)
WHERE a.u AND NOT b.u
  AND 10 * abs(a.tp * b.pos - b.tp * a.pos) <= a.pos * b.pos
  AND 10 * abs(a.fp * b.neg - b.fp * a.neg) <= a.neg * b.neg
QUALIFY row_number() OVER (
    PARTITION BY agency_id
    ORDER BY n_correct DESC, abs(threshold_u - threshold_p), threshold_u, threshold_p) = 1
