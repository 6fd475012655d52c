WITH kept AS (
    SELECT grp, date_trunc('month', screened_at)::DATE AS month_start, decile_score,
           year(screened_at) = min(year(screened_at)) OVER (PARTITION BY grp) AS in_baseline
    FROM audited WHERE screened_at IS NOT NULL AND decile_score BETWEEN 1 AND 10
), per_level AS (
    SELECT *, unnest(range(1, 11)) AS level FROM kept
), months AS (
    SELECT grp, month_start, level, count(*) AS n, avg(decile_score) AS mean_score,
           (count(*) FILTER (decile_score = level) + 0.5) / (n + 5) AS m
    FROM per_level GROUP BY grp, month_start, level
), baselines AS (
    SELECT grp, level, (count(*) FILTER (decile_score = level) + 0.5) / (count(*) + 5) AS b
    FROM per_level WHERE in_baseline GROUP BY grp, level
)
SELECT grp, month_start, n, mean_score, sum((m - b) * ln(m / b)) AS psi
FROM months JOIN baselines USING (grp, level)
GROUP BY grp, month_start, n, mean_score
