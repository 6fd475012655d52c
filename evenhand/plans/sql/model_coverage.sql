WITH decided AS (
    SELECT screening_id, model_name, pred FROM predictions
    QUALIFY pred IN (0, 1) AND row_number() OVER (
        PARTITION BY screening_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM predictions)) AS model_name
    FROM (SELECT DISTINCT screening_id, grp, positive FROM audited)
)
SELECT model_name, grp, count(pred) AS n_covered, 100 * n_covered / count(*) AS covered_pct,
       100 * avg(positive) FILTER (pred IS NOT NULL) AS covered_actual_pct,
       100 * avg(positive) AS actual_pct
FROM offered LEFT JOIN decided USING (screening_id, model_name)
GROUP BY model_name, grp
