WITH scores AS (
    SELECT grp, label, decile_score AS score,
           quantile_cont(score, 0.25) OVER curve AS q1,
           quantile_cont(score, 0.5) OVER curve AS median,
           quantile_cont(score, 0.75) OVER curve AS q3,
           score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM audited
    WHERE label IN (0, 1) AND decile_score IS NOT NULL
    WINDOW curve AS (PARTITION BY grp, label)
)
SELECT grp, label, q1, median, q3, min(score) FILTER (inside) AS whisker_low,
       max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM scores
GROUP BY grp, label, q1, median, q3
