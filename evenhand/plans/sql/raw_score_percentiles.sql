WITH lists AS (
    SELECT quantile_cont(raw_score, [i / 100 FOR i IN range(101)]) FILTER (u) AS scores_u,
           quantile_cont(raw_score, [i / 100 FOR i IN range(101)]) FILTER (p) AS scores_p
    FROM audited WHERE isfinite(raw_score)
)
SELECT unnest(range(101))::INT AS percentile, unnest(scores_u) AS score_u,
       unnest(scores_p) AS score_p
FROM lists
