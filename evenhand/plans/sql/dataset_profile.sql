SELECT count(*) AS n_rows, 15 AS n_cols, count(DISTINCT grp) AS n_groups,
       min(decile_score) AS min_score, max(decile_score) AS max_score,
       100 * avg(pred) AS predicted_pct
FROM audited
