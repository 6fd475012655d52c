SELECT model_name, grp, count(*) FILTER (pred = current_pred) AS n_same,
       count(*) FILTER (pred < current_pred AND label = 0) AS fp_mended,
       count(*) FILTER (pred > current_pred AND label = 0) AS fp_caused,
       count(*) FILTER (pred > current_pred AND label = 1) AS fn_mended,
       count(*) FILTER (pred < current_pred AND label = 1) AS fn_caused
FROM model_pairs
WHERE pred IN (0, 1)
GROUP BY model_name, grp
