WITH kept AS (
    SELECT u, p, label, decile_score AS score
    FROM audited WHERE label IN (0, 1) AND decile_score IS NOT NULL
)
SELECT decile_score,
       count(*) FILTER (u AND score = decile_score) AS n_u,
       count(*) FILTER (p AND score = decile_score) AS n_p,
       100 * avg(label) FILTER (u AND score = decile_score) AS actual_pct_u,
       100 * avg(label) FILTER (p AND score = decile_score) AS actual_pct_p,
       100 * avg(label) FILTER (u) AS ppv_pct_u, 100 * avg(label) FILTER (p) AS ppv_pct_p
FROM (SELECT DISTINCT score AS decile_score FROM kept) JOIN kept ON score >= decile_score
GROUP BY decile_score
