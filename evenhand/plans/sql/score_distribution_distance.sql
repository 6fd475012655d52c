WITH counts AS (
    SELECT label, raw_score, count(*) FILTER (u) AS at_u, count(*) FILTER (p) AS at_p
    FROM audited WHERE isfinite(raw_score) GROUP BY label, raw_score
), steps AS (
    SELECT *, coalesce(lead(raw_score) OVER upward - raw_score, 0) AS width,
           abs(sum(at_u) OVER upward / nullif(sum(at_u) OVER whole, 0)
               - sum(at_p) OVER upward / nullif(sum(at_p) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY label), upward AS (PARTITION BY label ORDER BY raw_score)
)
SELECT label, coalesce(sum(at_u), 0)::BIGINT AS n_u, coalesce(sum(at_p), 0)::BIGINT AS n_p,
       max(gap) AS max_gap, sum(gap * width) AS area_gap
FROM (VALUES (0), (1)) AS outcomes(label) LEFT JOIN steps USING (label)
GROUP BY label
